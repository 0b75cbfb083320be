"""Shared DataFrame helpers for the corpus operators. All of them execute entirely in the JVM."""

import json
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def text_or_empty(name: str) -> Column:
    """Return the named string column with nulls replaced by empty strings."""
    return F.coalesce(F.col(name), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z in `text`, leaving all other characters unchanged."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def document_key() -> Column:
    """Build a composite key that distinguishes documents even with shared or null IDs. Duplicate rows share a key."""
    return F.struct(
        F.col("doc_id").alias("doc_id"),
        F.xxhash64(text_or_empty("text")).alias("text_hash"),
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row even if a lambda in `func` references it repeatedly."""
    return F.transform(F.array(value), func)[0]


def with_non_inlined_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that the optimizer will not inline into downstream filters and lambdas, avoiding recomputation."""
    return rows.select(
        "*",
        F.inline(
            F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
        ),
    )


def literal_array(records: Iterable[Mapping], schema: str) -> Column:
    """Build a literal array of structs with the given DDL `schema`, such as `"name string, size int"`."""
    return F.from_json(F.lit(json.dumps(list(records))), f"array<struct<{schema}>>")


def create_literal_df(
    spark: SparkSession, records: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame from literals. Unlike `createDataFrame`, this does not start a Python worker."""
    return spark.range(1, numPartitions=1).select(
        F.inline(literal_array(records, schema))
    )


def bounded_sample(rows: DataFrame, limit: int) -> DataFrame:
    """Deterministically sample up to `limit` distinct rows, regardless of partitioning. Only row hashes are sorted."""
    row_hash = F.xxhash64(*rows.columns)
    smallest_hashes = (
        rows.select(row_hash.alias("digest")).distinct().orderBy("digest").limit(limit)
    )
    return rows.filter(
        row_hash <= F.lit(smallest_hashes.agg(F.max("digest")).first()[0])
    ).distinct()
