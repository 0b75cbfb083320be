"""Helpers for building small test corpora. All text is synthetic."""

from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import assert_same_rows
from ticketloom.llm.tables import SCHEMAS

COMMON_WORDS = {
    "en": "the of and to a in is that it for was on with as be by this are at from".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im nicht dem ein eine als".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "one\u00a0word İ \u212a 🙂",
    "a b a b a b\n\na b a b a b\n \n ",
    "\x00 | <",
]


def generate_prose(rng: Random, n_words: int, lang: str = "en") -> str:
    """Generate sentences of random pseudo-words mixed with about 30% stop words from `lang`."""
    stop_words, words = COMMON_WORDS[lang], []
    for i in range(n_words):
        if rng.random() < 0.3:
            word = rng.choices(
                stop_words, [1 / rank for rank in range(1, len(stop_words) + 1)]
            )[0]
        else:
            word = "".join(
                rng.choice("bdfgklmnprst") + rng.choice("aeiou") for _ in range(3)
            )
        words.append(word.title() if i % 12 == 0 else word + "." * (i % 12 == 11))
    return " ".join(words)


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def create_texts_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, enumerate(texts), "doc_id long, text string")


def write_table(data_dir: Path, table_name: str, rows: Iterable[Sequence]) -> str:
    pq.write_table(
        _to_arrow_table(rows, SCHEMAS[table_name]), data_dir / f"{table_name}.parquet"
    )
    return str(data_dir)


def write_documents(data_dir: Path, texts: Iterable[str | None]) -> str:
    return write_table(
        data_dir,
        "documents",
        ((doc_id, text, None, None, None) for doc_id, text in enumerate(texts)),
    )


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def assert_columns_match_sql(
    result_df: DataFrame, data_dir: str, table_name: str, query: str
) -> None:
    """Assert that the output of a DuckDB query on one table matches the corresponding columns of `result_df`."""
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
        )
        expected = conn.sql(query)
        assert_same_rows(result_df.select(*expected.columns), expected.fetchall())


def assert_native_plan(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [
        operator
        for operator in ("Python", "Pandas", "Arrow", "ExistingRDD", "Cartesian")
        if operator in plan
    ]


def _to_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )
