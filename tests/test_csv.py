import math
from pathlib import Path

import pytest

from tests.compare import assert_same_rows
from trivane.sources.csv import MatrixCsv, cast_text, csv_scan, csv_scan_text, csv_sink

# Synthetic names that cover CSV parsing edge cases.
EDGE_CASE_NAMES = [
    "a, b",
    'say "hi"',
    "back\\",
    "two\nlines",
    "cr\r\nlf",
    "cr\ronly",
    " padded ",
    "Île",
    "NA",
    "",
    "#1",
]


def test_matrix_round_trip_is_exact(frame, output):
    values = [
        0.1 + 0.2,
        -1e-300,
        1.7976931348623157e308,
        5e-324,
        1e21,
        math.inf,
        -math.inf,
        0.0,
        7.0,
        None,
        math.nan,
    ]
    reloaded_df = csv_sink(
        frame("x double, name string", list(zip(values, EDGE_CASE_NAMES))),
        output,
        "name",
    )
    assert reloaded_df.columns == ["name", "x"]
    assert dict(reloaded_df.collect()) == dict(
        zip(EDGE_CASE_NAMES, [*values[:-1], None])
    )


def test_export_writes_header_and_overwrites_previous_export(spark, frame, output):
    csv_sink(frame("name string, x double", [("old", 1.0)]), output, "name")
    csv_sink(frame("name string, x double", [("new", math.nan)]), output, "name")
    (export_dir,) = MatrixCsv(spark, output).locations()
    assert [file.read_text() for file in Path(export_dir).glob("*.csv")] == [
        "name,x\nnew,NA\n"
    ]


def test_infers_schema_and_reads_missing_values_as_null(spark, tmp_path):
    (tmp_path / "in.csv").write_bytes(b'name,size\r\n"a, b",3\r\nNA,\r\n"",NA\r\n')
    df = csv_scan(spark, str(tmp_path))
    assert df.dtypes == [("name", "string"), ("size", "int")]
    assert_same_rows(df, [("a, b", 3), (None, None), (None, None)])


@pytest.mark.parametrize(
    "text",
    ["size,name\n3,a\n", "name\na\n", "name,size\na,3,extra\n", "name,size\na,many\n"],
)
def test_read_fails_on_schema_mismatch(spark, tmp_path, text):
    (tmp_path / "in.csv").write_text(text)
    schema = "name string, size int"
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        csv_scan(spark, str(tmp_path), schema).collect()
    with pytest.raises(Exception, match="FAILED_READ_FILE|unreadable size: many"):
        cast_text(csv_scan_text(spark, str(tmp_path), schema), schema).collect()


def test_single_file_is_split_across_partitions(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "10000"})
    (tmp_path / "in.csv").write_text(
        "name,size\n" + "".join(f'"a, {n}",{n}\n' for n in range(5000))
    )
    df = csv_scan(spark, str(tmp_path), "name string, size int")
    assert df.selectExpr("spark_partition_id()").distinct().count() > 5
    assert_same_rows(df, [(f"a, {n}", n) for n in range(5000)])


@pytest.mark.parametrize("row", ['"two\nlines",b', 'a,"two\nlines"'])
def test_embedded_newline_requires_multi_line_option(spark, tmp_path, row):
    (tmp_path / "in.csv").write_text(f"first,second\n{row}\n")
    schema = "first string, second string"
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        csv_scan(spark, str(tmp_path), schema).select("first").collect()
    assert "two\nlines" in tuple(
        csv_scan(spark, str(tmp_path), schema, multi_line=True).first()
    )
