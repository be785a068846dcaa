"""DuckDB SQL equivalents of the cleaning queries."""

from tillhouse.queries.inputs_sql import (
    BRONZE,
    CATALOG,
    DIMENSION,
    KEY,
    PASSES_FIRST_FAILURE,
    PASSES_STRICT,
    SILVER,
    STORED_LINES,
    VALUES,
    validate_rows,
    trim_to_null,
)

PARSE_RAW_VALUES = f"SELECT row_id, {VALUES} FROM {BRONZE}"

VALIDATE_STRICT = f"""
SELECT row_id, {PASSES_STRICT} AS is_valid, strict_reason AS _reason FROM {BRONZE}"""

VALIDATE_FIRST_FAILURE = f"""
SELECT row_id, {PASSES_FIRST_FAILURE} AS is_valid, first_reason AS _reason FROM {BRONZE}"""

SILVER_LAST_WINS = f"""
SELECT {KEY}, nombre_producto, unidades, precio_unitario, importe,
       row_id, _ingest_ts, _source_file, _batch_id
FROM {SILVER}"""

SUPERSEDED_VERSIONS = f"""
SELECT row_id, {KEY},
       row_number() OVER sale AS version,
       lead(row_id) OVER sale AS replaced_by,
       lead(_ingest_ts) OVER sale AS replaced_at,
       lead(importe) OVER sale - importe AS importe_delta,
       if(lead([unidades, precio_unitario]) OVER sale = [unidades, precio_unitario],
          'repeat', 'correction') AS kind
FROM {BRONZE} WHERE {PASSES_STRICT}
WINDOW sale AS (PARTITION BY {KEY} ORDER BY _ingest_ts, row_id)
QUALIFY replaced_by IS NOT NULL"""

NORMALIZE_TEXT = f"""
SELECT row_id,
       upper({trim_to_null("strip_accents(id_cliente)")}) AS id_cliente,
       upper({trim_to_null("strip_accents(id_producto)")}) AS id_producto,
       {trim_to_null("strip_accents(nombre_producto)")} AS nombre_producto
FROM raw_ventas"""

_REPAIRED = """(
    SELECT * REPLACE (upper(id_producto) AS id_producto,
                      replace(precio_unitario, '€', '') AS precio_unitario)
    FROM raw_ventas)"""

CUSTOM_STEPS_AND_RULES = f"""
WITH stops AS (
    SELECT CASE WHEN fecha IS NULL OR id_cliente IS NULL OR id_producto IS NULL
                     OR importe IS NULL THEN 1
                WHEN unidades < 0 OR unidades != floor(unidades) THEN 2
                WHEN precio_unitario < 0 THEN 3
                WHEN id_producto !~ '^P[0-9]+$' THEN 4
                ELSE 5 END AS stopped_at
    FROM {validate_rows(_REPAIRED)})
SELECT pos, rule, count(stopped_at) AS rows_in,
       count(*) FILTER (stopped_at > pos) AS rows_out,
       count(*) FILTER (stopped_at = pos) AS rows_removed
FROM (VALUES (1, 'obligatorios'), (2, 'unidades_enteras'),
             (3, 'precio_no_negativo'), (4, 'patron_producto')) filters(pos, rule)
LEFT JOIN stops ON stopped_at >= pos
GROUP BY ALL"""

CATALOG_ORPHANS = f"""
SELECT {KEY}, amount AS importe,
       if(id_producto IN (SELECT id_producto FROM {CATALOG}), 'catalog_row_invalid', 'not_listed')
           AS cause
FROM {STORED_LINES} ANTI JOIN {DIMENSION} USING (id_producto)"""
