"""Run a Python generator over each partition, using size-bounded Arrow batches for input and output."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_MAX_CHUNK_ROWS = 256
_MAX_CHUNK_TEXT_SIZE = 4 << 20


def map_partitions(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply `func` to each partition's row iterator and return the rows it yields."""
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, batch.num_rows, _MAX_CHUNK_ROWS):
                columns = batch.slice(start, _MAX_CHUNK_ROWS).columns
                yield from zip(*(column.to_pylist() for column in columns), strict=True)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(func(iter_rows(batches))):
            yield pa.record_batch(list(zip(*chunk, strict=True)), schema=arrow_schema)

    return df.mapInArrow(process_partition, output_schema)


def map_groups(
    df: DataFrame, func: Callable[[list[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Group by the first column, apply `func` to each group and return the rows it yields.

    Group sizes must be bounded. Groups share Arrow batches, making small ones far cheaper than with `applyInArrow`.
    """

    def process_groups(partition: Iterator[tuple]) -> Iterator[tuple]:
        for _, group in groupby(partition, itemgetter(0)):
            yield from func(list(group))

    group_key = df.columns[0]
    return map_partitions(
        df.repartition(group_key).sortWithinPartitions(group_key),
        process_groups,
        schema,
    )


def iter_chunks(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Yield `rows` in order as chunks, flushing each when it reaches the row count or text size limit."""
    chunk, text_size = [], 0
    for row in rows:
        chunk.append(row)
        text_size += sum(len(value) for value in row if isinstance(value, (str, bytes)))
        if len(chunk) == _MAX_CHUNK_ROWS or text_size >= _MAX_CHUNK_TEXT_SIZE:
            yield chunk
            chunk, text_size = [], 0
    if chunk:
        yield chunk


def get_column_type(df: DataFrame, column_name: str) -> str:
    """Return a column's data type as a DDL string."""
    return df.schema[column_name].dataType.simpleString()
