"""Tests for listing and reading drop files. All files, including malformed ones, are synthetic."""

import csv
import io
import json
import random

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows, rows
from tests.samples import write_files
from tillhouse.sources import drops
from tillhouse.sources import files as file_reader
from tillhouse.sources.files import build_file_listing
from tillhouse.sources.inference import infer_csv_schemas


@pytest.fixture(params=["whole", "split"])
def read(request, spark, tmp_path, settings_for_test):
    """Return a reader for columns a and b that reads files whole or in many small splits."""
    max_bytes = drops.MAX_WHOLE_FILE_BYTES
    if request.param == "split":
        settings_for_test({"spark.sql.files.maxPartitionBytes": "128"})
        max_bytes = len(file_reader.BYTE_ORDER_MARK.encode())

    def read_files(files: dict[str, str]):
        folder = write_files(tmp_path / "en trada+1", files)
        return drops.read_drops(spark, folder, ["a", "b"], whole_file_bytes=max_bytes)

    return read_files


def test_csv_columns_are_resolved_by_name(read):
    files = {
        "swapped.csv": '\ufeff"b",a\r\n1,2\r\n\r\n \r\n"x,""y""", NA \r\n',
        "short.csv": '\n\na,b,c\n1\n"",\n1,2,3,4\n1,2,',
        "other.csv": "A, a,a;b\n1,2,3\n",
        "header.csv": "a,b\n",
        "empty.csv": "",
    }
    assert_rows(
        read(files).select("_source_file", "record_no", "a", "b", "corrupt", "_line"),
        [
            ("swapped.csv", 1, "2", "1", False, None),
            ("swapped.csv", 2, " NA ", 'x,"y"', False, None),
            ("short.csv", 1, "1", None, False, None),
            ("short.csv", 2, None, None, False, None),
            ("short.csv", 3, None, None, True, "1,2,3,4"),
            ("short.csv", 4, "1", "2", False, None),
            ("other.csv", 1, None, None, False, None),
        ],
    )


def test_json_values_preserve_source_formatting(read):
    cases = {
        '{"a":1.50,"b":-1E+2}': ("1.50", "-1E+2"),
        ' {"a":"", "b":true, "A":1} ': ("", "true"),
        r'{"a":"\u00f1 \"7\" 1.0\\","c":{"d":[1,2.0]},"b":0.10}': (
            'ñ "7" 1.0\\',
            "0.10",
        ),
        '{"a":":1.0","c":[": 2"],"b" :\t2.50}': (":1.0", "2.50"),
        r'{"a":"x\":1.0","b":-0}': ('x":1.0', "-0"),
        '{"a":null}': (None, None),
        "{}": (None, None),
    }
    df = read({"x.jsonl": "\r\n".join(cases)}).filter("NOT corrupt")
    expected = [
        (record_no, *values) for record_no, values in enumerate(cases.values(), 1)
    ]
    assert_rows(df.select("record_no", "a", "b"), expected)


def test_malformed_json_line_does_not_affect_other_records(read):
    malformed = [
        '{"a":"x',
        '{"a":1} x',
        '{"a":1}{"a":2}',
        '{"a":1},{}',
        '{"a":1},{}]',
        '[{"a":1}]',
    ]
    malformed += ["{'a':1}", '{"a":NaN}', '{"a":01}', '{"a":1.}', '{"a":1,}', "{1:2}"]
    malformed += ["null", "17", "]"]
    df = read({"x.ndjson": "\n".join([*malformed, '{"a":1}'])})
    expected = [
        (record_no, None, True, line) for record_no, line in enumerate(malformed, 1)
    ]
    expected.append((len(malformed) + 1, "1", False, None))
    assert_rows(df.select("record_no", "a", "corrupt", "_line"), expected)


def test_bom_handling_is_independent_of_file_size(read):
    bom, line = "\ufeff", '{"a":1}'
    files = {
        "first.jsonl": f"{bom}{line}\r\n" + f"{line}\n" * 40,
        "alone.jsonl": f"{bom} \n\n{line}",
        "only.jsonl": bom,
        "later.jsonl": f"\n{bom}{line}",
        "marked.csv": f"{bom}\na\n1",
        "twice.csv": f"{bom}{bom}a\n1",
    }
    assert_rows(
        read(files).select("_source_file", "record_no", "a", "_line"),
        [
            ("first.jsonl", 1, None, bom + line),
            *[("first.jsonl", record_no, "1", None) for record_no in range(2, 42)],
            ("alone.jsonl", 1, None, f"{bom} "),
            ("alone.jsonl", 2, "1", None),
            ("only.jsonl", 1, None, bom),
            ("later.jsonl", 1, None, bom + line),
            ("marked.csv", 1, "1", None),
            ("twice.csv", 1, None, None),
        ],
    )


@pytest.mark.parametrize(("name", "mounted"), [("_x.csv", False), ("10:30.csv", True)])
def test_large_file_with_special_name_is_split_without_copying(
    spark, tmp_path, settings_for_test, unmounted, name, mounted
):
    settings_for_test({"spark.sql.files.maxPartitionBytes": "1000"})
    folder = write_files(tmp_path, {name: "\n".join(["a", *map(str, range(1, 2000))])})
    df = drops.read_drops(
        spark, folder if mounted else unmounted(folder), ["a"], None, 999
    )
    assert_rows(
        df.selectExpr("record_no", "int(a)"), zip(range(1, 2000), range(1, 2000))
    )
    assert df.select(F.spark_partition_id()).distinct().count() > 5
    assert sum(spark.read.parquet(path).count() for path in df.inputFiles()) < 20


def test_files_are_read_in_batches(read, monkeypatch):
    original_scan, batch_sizes = file_reader._scan, []

    def scan_spy(spark, folder, batch, *args, **options):
        batch_sizes.append(len(batch))
        return original_scan(spark, folder, batch, *args, **options)

    monkeypatch.setattr(file_reader, "FILES_PER_BATCH", 3)
    monkeypatch.setattr(file_reader, "_scan", scan_spy)
    df = read({f"{i}.csv": f"a\n{i}" for i in range(7)})
    assert_rows(df.selectExpr("int(a)"), zip(range(7)))
    assert (max(batch_sizes), sum(batch_sizes)) == (3, 7)


def test_random_values_round_trip_through_csv_and_json(read):
    rng = random.Random(3)

    def generate_value() -> str:
        return "".join(rng.choices('ab1.-,"" \\{}:ñ😀\t\u2028', k=rng.randint(1, 6)))

    records = [(generate_value(), generate_value()) for _ in range(100)] + [
        ("x" * 3000, '"' * 300)
    ]
    csv_buffer = io.StringIO()
    csv.writer(csv_buffer).writerows([("a", "b"), *records])
    json_text = "\n".join(
        json.dumps({"b": b, "a": a}, ensure_ascii=False) for a, b in records
    )
    df = read({"x.csv": csv_buffer.getvalue(), "x.jsonl": json_text}).select(
        "record_no", "a", "b"
    )
    assert_rows(
        df, [(record_no, *record) for record_no, record in enumerate(records, 1)] * 2
    )


def test_extra_columns_are_preserved(read):
    df = read({"x.csv": "c,a,c,d\n1,2,3\n", "x.jsonl": '{"a":1,"c":2.0}'})
    assert_rows(
        df.selectExpr("to_json(_extra)"), [('{"c":"1","d":null}',), ('{"c":"2.0"}',)]
    )


def test_batch_ids_match_manifest_for_special_file_names(spark, read, tmp_path):
    names = [
        "a b.csv",
        "50%+ñ.csv",
        "[1]*{x}?.csv",
        "_late.csv",
        ".dot.csv",
        "10:30.csv",
        "#.csv",
    ]
    names += ["_50% ñ+[*]#${x}.csv"]
    ignored = ["x.CSV", "x.csv.tmp", "sub/x.csv", "folder.csv/x.csv"]
    df = read(dict.fromkeys(names + ignored, "a\n1\n")).select(
        "_source_file", "_batch_id"
    )
    listing = drops.list_drops(spark, str(tmp_path / "en trada+1"))
    manifest_rows = rows(
        drops.build_drop_manifest(listing).select("_source_file", "_batch_id")
    )
    assert [name for name, _ in manifest_rows] == sorted(names)
    assert_rows(df, manifest_rows)


def test_empty_folder_returns_empty_dataframe(read):
    df = read({})
    assert df.isEmpty() and {"a", "b", "_batch_id"} <= set(df.columns)


def test_batch_id_depends_on_name_size_and_mtime(spark):
    stats = [
        ("a.csv", 1, 0),
        ("b.csv", 1, 0),
        ("a.csv", 2, 0),
        ("a.csv", 1, 1),
        ("a.csv", 1, 0),
    ]
    manifest_df = drops.build_drop_manifest(
        build_file_listing(spark, [drops.FileEntry(*s) for s in stats])
    )
    assert manifest_df.select("_batch_id").distinct().count() == 4


def test_schema_is_inferred_per_file(spark, tmp_path):
    files = {
        "a.csv": "i,d,b,s,none\n-1,1,TRUE,1,\n+2,.5e1,false,nan\nx,x,x,x,x,x\n",
        "b.csv": "i\n" + "1" * 19,
        "c.csv": "i\n",
    }
    schemas_df = infer_csv_schemas(
        drops.read_csv_lines(spark, write_files(tmp_path, files))
    )
    assert_rows(
        schemas_df,
        [
            ("a.csv", 1, "i", "bigint", 2, 0),
            ("a.csv", 2, "d", "double", 2, 0),
            ("a.csv", 3, "b", "boolean", 2, 0),
            ("a.csv", 4, "s", "string", 2, 0),
            ("a.csv", 5, "none", "string", 0, 2),
            ("b.csv", 1, "i", "double", 1, 0),
            ("c.csv", 1, "i", "string", 0, 0),
        ],
    )
