"""Helpers to hash, sample and annotate rows that may have null or duplicate ids and arbitrary column names."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, VariantType

from trivane.functions.cleaning import column
from trivane.operators.relational import lookup_join, alias_columns


def digest(text: Column) -> Column:
    """Return the first 16 bytes of the text's SHA-256 hash, treating null as an empty string."""
    return F.unhex(F.substring(F.sha2(F.coalesce(text, F.lit("")), 256), 1, 32))


def row_hash(rows: DataFrame, seed: int = 0) -> Column:
    """Return a 64-bit hash of all columns, regardless of their types."""
    hash_inputs = []
    for field in rows.schema:
        value = column(field.name)
        is_hashable = isinstance(field.dataType, AtomicType) and not isinstance(
            field.dataType, VariantType
        )
        hash_inputs += [
            value.isNull(),
            value if is_hashable else F.to_json(F.struct(value)),
        ]
    return F.xxhash64(F.lit(seed), *hash_inputs)


def pack_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Nest each row in a ``row`` struct so that its column names cannot collide with the added ``columns``."""
    return rows.select(F.struct("*").alias("row"), *alias_columns(columns))


def unpack_rows(packed: DataFrame, **columns: Column) -> DataFrame:
    """Reverse ``pack_rows``, adding ``columns`` or replacing existing columns with the same names."""
    row = F.col("row")
    for name, value in columns.items():
        row = row.withField(name, value)
    return packed.select(row.alias("row")).select("row.*")


def pack_and_join(
    rows: DataFrame, lookup: DataFrame, keys: Mapping[str, Column], how: str = "left"
) -> DataFrame:
    """Pack the rows and null-safe join them to ``lookup``. ``keys`` maps its join keys to expressions over ``rows``."""
    return lookup_join(pack_rows(rows, **keys), lookup, list(keys), how)


def bounded_sample(
    rows: DataFrame,
    size: int,
    population: Column,
    seed: int,
    strata: Sequence[str] = (),
) -> DataFrame:
    """Sample at most ``size`` distinct rows per stratum. The result does not depend on the input partitioning.

    ``population`` is the row count of each row's stratum. It is used to prefilter the stratum to a small multiple of
    ``size``, so the shuffle does not grow with the table. ``sample_no`` holds each row's rank in the random order.
    """
    draw = F.shiftrightunsigned(row_hash(rows, seed), 11) / F.lit(2.0**53)
    candidates = pack_rows(
        rows, draw=draw, stratum=F.struct(F.lit(0), *strata), population=population
    )
    candidates = candidates.filter(
        F.col("draw") * F.col("population") < 3 * size
    ).dropDuplicates(["draw"])
    rank = F.row_number().over(Window.partitionBy("stratum").orderBy("draw"))
    return unpack_rows(
        candidates.withColumn("number", rank).filter(F.col("number") <= size),
        sample_no=F.col("number"),
    )
