"""Split a CSV or JSON line into string cells, preserving the raw text.

Spark's built-in readers map CSV cells by position and reformat JSON numbers. Neither is suitable,
because column order varies between source files and bronze must keep the original text.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_CSV_CELL = r'\G("(?:[^"]++|"")*+"(?=,)|[^,]*+),'

_JSON_NUMBER = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
# An unescaped quote at a position where a string cannot start must be a closing quote.
_NUMERIC_FIELD = rf'"(?<![\\{{\[,:\s]")(\s*+:\s*+)({_JSON_NUMBER})'
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into cells, keeping any enclosing quotes; see ``unquote_csv_cell``."""
    quote_aware_cells = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_CSV_CELL)
    )
    return F.when(line.contains('"'), quote_aware_cells).otherwise(F.split(line, ","))


def csv_unquote(cell: Column) -> Column:
    """Strip a cell's enclosing quotes and unescape the doubled quotes inside them."""
    unquoted = F.replace(
        cell.substr(F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    is_quoted = cell.startswith('"') & cell.endswith('"') & (cell != '"')
    return F.when(is_quoted, unquoted).otherwise(cell)


def unquote_csv_cell(cell: Column) -> Column:
    """Return the unquoted cell value. Empty cells, quoted or not, become null."""
    return F.when(~cell.isin("", '""'), csv_unquote(cell))


def parse_json_values(line: Column) -> Column:
    """Parse a line into an array of JSON objects plus an end marker; see ``extract_json_object``.

    Numbers are quoted first so that ``1.50`` stays ``1.50``. The parser ignores trailing content
    after a complete value, so the end marker is needed to verify that it consumed the whole line.
    """
    quoted = F.regexp_replace(line, _NUMERIC_FIELD, '"$1"$2"')
    json_array = F.concat(
        F.lit("["), quoted, F.lit(',{"end":"'), _end_marker(line), F.lit('"}]')
    )
    return F.from_json(json_array, "array<map<string,string>>", _STRICT_JSON)


def extract_json_object(line: Column, values: Column) -> Column:
    """Extract the field map from ``parse_json_values`` output; null unless the line is one object."""
    is_single_object = (F.array_size(values) == 2) & (
        F.get(values, 1)["end"] == _end_marker(line)
    )
    return F.when(is_single_object, F.get(values, 0))


def _end_marker(line: Column) -> Column:
    return F.xxhash64(line).cast("string")


def pack_row(*columns: str) -> Column:
    """Serialize the given columns as a JSON object."""
    return F.to_json(F.struct(*columns))
