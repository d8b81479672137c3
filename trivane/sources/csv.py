"""Read and write RFC 4180 CSV files with a header row and ``NA`` for missing values."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from trivane.functions.cleaning import MISSING_TEXT, column, is_present, missing_as_null
from trivane.sources.store import StoredTable

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# With column pruning, the parser would not detect rows with too few or too many fields.
_STRICT_READ_OPTIONS = {
    "mode": "FAILFAST",
    "enforceSchema": False,
    "columnPruning": False,
}


def csv_scan(
    spark: SparkSession, path: str, schema: str | None = None, multi_line: bool = False
) -> DataFrame:
    """Read CSV files, treating empty fields and ``NA`` as null and inferring the schema if none is given.

    The read fails on a malformed row or a header that does not match ``schema``. Large files are split across
    tasks, so a line break inside a field produces malformed rows. Files with such fields need
    ``multi_line``, which reads each file in a single task.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS, **_STRICT_READ_OPTIONS, multiLine=multi_line
    )
    return reader.csv(
        path,
        schema,
        inferSchema=schema is None,
        nullValue=MISSING_TEXT,
        emptyValue=MISSING_TEXT,
    )


def csv_scan_text(
    spark: SparkSession, path: str, schema: str, multi_line: bool = False
) -> DataFrame:
    """Like :func:`csv_scan`, but read every field of ``schema`` as a raw string."""
    string_schema = StructType(
        [StructField(name, StringType()) for name in StructType.fromDDL(schema).names]
    )
    return spark.read.options(
        **_CSV_OPTIONS, **_STRICT_READ_OPTIONS, multiLine=multi_line
    ).csv(path, string_schema)


def cast_text(df: DataFrame, schema: str) -> DataFrame:
    """Cast the string columns from :func:`csv_scan_text` to their declared types, failing on invalid values."""
    return df.withColumns(
        {field.name: _cast_field(field) for field in StructType.fromDDL(schema)}
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new directory, in the dialect that :func:`csv_scan` reads."""
    df.write.options(**_CSV_OPTIONS).csv(path)


class MatrixCsv(StoredTable):
    """A labelled matrix stored as CSV: a non-null string key followed by numeric columns."""

    def _save(self, writer: DataFrameWriter, location: str) -> None:
        writer.options(**_CSV_OPTIONS, lineSep="\n", nullValue=MISSING_TEXT).csv(
            location
        )

    def _load(self, locations: list[str], schema: StructType) -> DataFrame:
        # Parse NA as NaN rather than null to preserve a key whose literal value is "NA".
        reader = self.spark.read.options(
            **_CSV_OPTIONS,
            **_STRICT_READ_OPTIONS,
            multiLine=True,
            lineSep="\n",
            nanValue=MISSING_TEXT,
        )
        key = schema.names[0]
        return _nan_as_null(reader.csv(locations, schema)).withColumn(
            key, F.coalesce(column(key), F.lit(""))
        )


def csv_sink(matrix_df: DataFrame, path: str, key: str, **notes: Any) -> DataFrame:
    """Publish a matrix as CSV with ``key`` as the first column, replacing any earlier export, and read it back."""
    reordered_df = matrix_df.select(
        column(key), *[column(name) for name in matrix_df.columns if name != key]
    )
    return MatrixCsv(matrix_df.sparkSession, path).replace(
        _nan_as_null(reordered_df), **notes
    )


def _cast_field(field: StructField) -> Column:
    raw_col = column(field.name)
    if field.dataType == StringType():
        return missing_as_null(raw_col)
    cast_error = F.raise_error(F.concat(F.lit(f"unreadable {field.name}: "), raw_col))
    return F.when(
        is_present(raw_col), F.coalesce(raw_col.try_cast(field.dataType), cast_error)
    )


def _nan_as_null(df: DataFrame) -> DataFrame:
    double_cols = [field.name for field in df.schema if field.dataType == DoubleType()]
    return df.withColumns(
        {name: F.nanvl(column(name), F.lit(None)) for name in double_cols}
    )
