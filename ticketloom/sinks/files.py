"""Wrapper for Spark's streaming file sink, whose commit log provides exactly-once output."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from ticketloom.sinks.checkpoints import validate_checkpoint
from ticketloom.sinks.folders import Folder

# Write null fields explicitly so every JSON line has the same keys.
_WRITE_OPTIONS = {"json": {"ignoreNullFields": "false"}, "parquet": {}}
FILE_FORMATS = tuple(_WRITE_OPTIONS)


@dataclass(frozen=True)
class FileSink:
    """An append-only streaming sink backed by a folder of JSON Lines or Parquet files."""

    spark: SparkSession
    path: str
    schema: str
    format: str = "parquet"

    def writer(self, stream_df: DataFrame, checkpoint: str) -> DataStreamWriter:
        """Return a writer that appends the stream. All writes to the folder must use the same checkpoint."""
        validate_checkpoint(
            Folder(self.spark, checkpoint), [Folder(self.spark, self.path)]
        )
        options = {
            "path": self.path,
            "checkpointLocation": checkpoint,
            **_WRITE_OPTIONS[self.format],
        }
        return stream_df.writeStream.format(self.format).options(**options)

    def read(self) -> DataFrame:
        """Read the committed rows. Files from interrupted batches are not in the commit log and are skipped."""
        return self.spark.read.load(self.path, self.format, self.schema)

    def committed_files(self) -> DataFrame:
        """List the `file_name` and `file_path` (a URI) of each non-empty committed file without opening it."""
        files = (
            self.spark.read.format("binaryFile").load(self.path).filter("length > 0")
        )
        return files.select("_metadata.file_name", "_metadata.file_path")
