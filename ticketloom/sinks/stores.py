"""Parquet stores with idempotent appends, so `foreachBatch` can safely retry after a failure.

Each batch is written to a hidden staging folder, then committed by renaming it to its batch ID. Readers never
see partial writes, replayed batches are skipped, and nothing is overwritten. Like Spark's streaming
checkpoints, this requires a single writer per store and a file system with atomic renames.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ticketloom.session import unless_configured
from ticketloom.sinks.folders import Folder

MAX_ROWS_PER_FILE = 5_000_000

# Opening a file has a fixed cost regardless of row count, so spread even small partitions across tasks.
_SMALL_WRITE_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"}


class ParquetStore:
    """A folder of Parquet files with a fixed schema. Reads return an empty DataFrame until the first write."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema)

    def _scan(self, subfolders: Collection[str], **options: str) -> DataFrame:
        if not subfolders:
            null_cols = (
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            )
            return self.spark.range(0).filter(F.lit(False)).select(*null_cols)
        paths = (f"{self.folder.path}/{name}" for name in subfolders)
        return (
            self.spark.read.schema(self.schema)
            .options(**options)
            .parquet(*paths)
            .select(*self.schema.names)
        )

    @staticmethod
    def _write(
        df: DataFrame,
        staging_dir: Folder,
        partition_by: str | None = None,
        rebalance: bool = False,
    ) -> None:
        """Write to a staging folder. `rebalance` sends each small partition to one task and splits large ones."""
        if partition_by and rebalance:
            df = df.hint("rebalance", partition_by)
        with unless_configured(
            df.sparkSession, _SMALL_WRITE_CONF if partition_by else {}
        ):
            df.write.option("maxRecordsPerFile", MAX_ROWS_PER_FILE).parquet(
                staging_dir.path, partitionBy=partition_by
            )


class AppendStore(ParquetStore):
    """An append-only store with one `batch_id=<n>` folder per batch, readable by any Parquet reader."""

    def batch_folder(self, batch_id: int) -> Folder:
        """Return the folder a batch is committed to."""
        return self.folder / f"batch_id={batch_id}"

    def next_batch_id(self) -> int:
        """Return the ID after the last committed batch, for non-streaming writers."""
        return max(map(int, self.folder.names("batch_id=")), default=-1) + 1

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append the batch unless it is already committed."""
        target = self.batch_folder(batch_id)
        if not target.exists():
            with self.folder.draft() as staging_dir:
                self._write(df.select(*self.schema.names), staging_dir)
                staging_dir.move_to(target)

    def read(self, batches: Collection[int] | None = None) -> DataFrame:
        """Read the given batches, or all batches by default."""
        if batches is None:
            return self._scan([""] if self.folder.holds_data() else [])
        return self._scan([f"batch_id={batch_id}" for batch_id in batches])


class PartitionedStore(ParquetStore):
    """An append-only store partitioned by the column `by`, which must not be null.

    Data is stored under `<value>/batch_id=<n>` with all columns, so any Parquet reader can read a single partition.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, by: str) -> None:
        super().__init__(spark, path, schema)
        self.by = by

    def parts(self) -> set[str]:
        """Return the existing partition values as strings."""
        return set(self.folder.entries())

    def append(
        self, df: DataFrame, batch_id: int, *, rebalance: bool = True
    ) -> set[str]:
        """Append the batch, skipping partitions that already have it, and return all of its partition values.

        `rebalance` adds a shuffle but prevents each task from writing a small file to every partition.
        """
        output_df = df.select(*self.schema.names, F.col(self.by).alias("part"))
        with self.folder.draft() as staging_dir:
            self._write(output_df, staging_dir, "part", rebalance)
            partitions = set(staging_dir.names("part="))
            for partition in partitions:
                target = self.folder / f"{partition}/batch_id={batch_id}"
                if not target.exists():
                    (staging_dir / f"part={partition}").move_to(target)
        return partitions

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions, or all partitions by default."""
        existing_partitions = (
            self.parts()
            if partitions is None
            else self.parts().intersection(partitions)
        )
        return self._scan(sorted(existing_partitions), recursiveFileLookup="true")
