"""Versioned Parquet tables with atomic table and partition overwrites.

Spark's built-in overwrite deletes the old files before moving the new ones in, so a failure in between loses
both. These tables write to a staging folder and publish it alongside earlier versions with a single rename.
"""

from collections.abc import Callable, Collection, Iterator, Mapping
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketloom.sinks.folders import Folder
from ticketloom.sinks.stores import ParquetStore
from ticketloom.workspace import cached

# Spark's folder name for null partition values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Hidden folder for a version's optional lineage metadata. It is retained after the version's data is deleted.
NOTES_NAME = "_notes"
# Hidden folder of `<n>@<partition>` markers, each recording that a version retains a partition's first n layers.
_RETAINED_LAYERS = "_kept"


class VersionedTable(ParquetStore):
    """A table that stores each write as a numbered version under `version=<n>`.

    With `partition_by`, a version contains only the partitions it replaces. Each partition is read from the latest
    version that wrote it, plus any *layers* (earlier versions' data) that version retained. Partitions are
    identified by folder name, such as "2026-03-16". Data written by this instance is deleted `keep_versions`
    versions after it is superseded; data from earlier runs is retained.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
        keep_versions: int = 10,
    ) -> None:
        super().__init__(spark, path, schema)
        self.partition_by = partition_by
        self.keep_versions = keep_versions
        self._written: list[int] = []
        self._listings: dict[int, dict[str, int]] = {}

    @staticmethod
    def lies_at(spark: SparkSession, path: str) -> bool:
        """Return whether `path` contains a versioned table rather than plain files."""
        return next(Folder(spark, path).entries(), "").startswith("version=")

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Open the table at `path`, inferring its schema and partitioning from the latest version with files."""
        folder = Folder(spark, path)
        for version in sorted(map(int, folder.names("version=")), reverse=True):
            version_dir = folder / f"version={version}"
            if (
                spark.read.format("binaryFile")
                .load(version_dir.path)
                .select("path")
                .isEmpty()
            ):
                continue
            partition_by = next(
                (
                    name.partition("=")[0]
                    for name in version_dir.entries()
                    if "=" in name
                ),
                None,
            )
            # A partition column that is all null in this version is inferred as void, so fall back to string.
            dtypes = spark.read.parquet(version_dir.path).dtypes
            schema = ", ".join(
                f"{name} {'string' if dtype == 'void' else dtype}"
                for name, dtype in dtypes
            )
            return cls(spark, path, schema, partition_by)
        raise FileNotFoundError(f"{path} holds no version of a table.")

    def versions(self) -> list[int]:
        """Return the published version numbers in ascending order."""
        return sorted(map(int, self.folder.names("version=")))

    def latest_version(self) -> int:
        """Return the latest version number, or -1 if the table has never been written."""
        return max(self.versions(), default=-1)

    def version_folder(self, version: int) -> Folder:
        """Return the folder a version is published to."""
        return self.folder / f"version={version}"

    def partitions_in(self, folder: Folder) -> frozenset[str]:
        """Return the partitions in a version or staging folder. An unpartitioned table has one, named ""."""
        return frozenset(
            folder.names(f"{self.partition_by}=") if self.partition_by else [""]
        )

    def changed_in(self, version: int) -> frozenset[str]:
        """Return the partitions written by a published version."""
        return frozenset(self._kept_layers(version))

    def layers(self, up_to: int | None = None) -> dict[str, list[int]]:
        """Map each partition to the versions containing its rows, oldest first, optionally as of version `up_to`."""
        layers: dict[str, list[int]] = {}
        for version in self.versions():
            if up_to is None or version <= up_to:
                for name, retained_count in self._kept_layers(version).items():
                    layers[name] = [*layers.get(name, [])[:retained_count], version]
        return layers

    def partitions(self) -> dict[str, int]:
        """Map each partition to the latest version that wrote it."""
        return {name: versions[-1] for name, versions in self.layers().items()}

    def layer_folder(self, version: int, partition: str) -> Folder:
        """Return the data folder for the given version and partition."""
        return self.folder / self._subfolder(version, partition)

    def notes(self) -> list[Folder]:
        """Return the `NOTES_NAME` folder of every version that has one."""
        folders = (
            self.version_folder(version) / NOTES_NAME for version in self.versions()
        )
        return [folder for folder in folders if folder.exists()]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot of the given partitions, or of all partitions by default."""
        paths = [
            self._subfolder(version, name)
            for name, versions in self.layers().items()
            if partitions is None or name in partitions
            for version in versions
        ]
        return self._scan(paths, basePath=self.folder.path)

    def read_last_layers(self, partitions: Collection[str]) -> DataFrame:
        """Read only the latest layer of each given partition."""
        paths = [
            self._subfolder(version, name)
            for name, version in self.partitions().items()
            if name in partitions
        ]
        return self._scan(paths, basePath=self.folder.path)

    def is_published(self, version: int | None) -> bool:
        """Return whether writing `version` would be a replay. Raise `ValueError` if it is older than the latest."""
        latest = self.latest_version()
        if version is not None and version < latest:
            raise ValueError(
                f"{self.folder.path} is at version {latest}, past {version}. Was its checkpoint lost?"
            )
        return version == latest

    def publish(
        self,
        df: DataFrame,
        version: int | None = None,
        *,
        replacing: Collection[str] = (),
        keeping: Mapping[str, int] | None = None,
        rebalance: bool = True,
        finish: Callable[[Folder], None] | None = None,
    ) -> None:
        """Atomically overwrite the partitions present in `df` or listed in `replacing`.

        `version` is the streaming batch ID and defaults to the next version number. `rebalance` shuffles rows so
        that small partitions get one file each and large ones are split across tasks; disable it when each task
        writes to only a few partitions. `finish` is called with the written staging folder and can raise to abort
        the commit. `keeping` maps a partition to the number of its oldest layers to retain alongside the new rows.
        """
        if self.is_published(version):
            return
        version = self.latest_version() + 1 if version is None else version
        with self.folder.draft() as staging_dir:
            self._write(
                df.select(*self.schema.names), staging_dir, self.partition_by, rebalance
            )
            for empty_partition in set(replacing) - self.partitions_in(staging_dir):
                (staging_dir / f"{self.partition_by}={empty_partition}").create()
            for name, retained_count in (keeping or {}).items():
                (staging_dir / f"{_RETAINED_LAYERS}/{retained_count}@{name}").create()
            if finish:
                finish(staging_dir)
            staging_dir.move_to(self.version_folder(version))
        self._written.append(version)
        self._discard_own_superseded()

    def refresh(
        self, partitions: Collection[str], df: DataFrame, version: int | None = None
    ) -> None:
        """Overwrite exactly the given partitions with the matching rows from `df`."""
        self.publish(
            df.filter(self._partition_name().isin(*partitions)),
            version,
            replacing=partitions,
        )

    def merge(
        self,
        changes: DataFrame,
        combine: Callable[[DataFrame], DataFrame] = lambda df: df,
        version: int | None = None,
    ) -> None:
        """Upsert `changes`, rewriting the affected partitions by applying `combine` to existing and new rows."""
        if self.is_published(version):
            return
        changes = combine(changes).select(*self.schema.names)
        if not self.versions():
            self.publish(changes, version)
            return
        with cached(changes):
            partitions = self.partitions_of(changes)
            self.publish(
                combine(self.read(partitions).unionByName(changes)),
                version,
                replacing=partitions,
            )

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition names for the rows in `df`."""
        if not self.partition_by:
            return {""}
        return {
            name for (name,) in df.select(self._partition_name()).distinct().collect()
        }

    def superseded(self) -> list[Folder]:
        """List folders superseded by later versions. Deleting them does not affect the current snapshot."""
        return [folder for _, folder in self._superseded(self.versions())]

    def _superseded(self, versions: Collection[int]) -> Iterator[tuple[int, Folder]]:
        """Yield (version, folder) pairs for data in `versions` that is superseded as of the latest of them."""
        layers = self.layers(up_to=max(versions, default=-1))
        for version in sorted(versions, reverse=True)[1:]:
            written = self.changed_in(version)
            replaced = {name for name in written if version not in layers[name]}
            if (
                replaced == written
                and not (self.version_folder(version) / NOTES_NAME).exists()
            ):
                yield version, self.version_folder(version)
            elif self.partition_by:
                yield from (
                    (version, self.layer_folder(version, name))
                    for name in sorted(replaced)
                )

    def _discard_own_superseded(self) -> None:
        versions_past_retention = self._written[
            : max(0, len(self._written) - self.keep_versions)
        ]
        for version, folder in self._superseded(versions_past_retention):
            folder.discard()
            self._listings.pop(version, None)
            if not self.version_folder(version).exists():
                self._written.remove(version)

    def _kept_layers(self, version: int) -> dict[str, int]:
        if version not in self._listings:
            folder = self.version_folder(version)
            retained_counts = dict(
                entry.split("@", 1)[::-1]
                for entry in (folder / _RETAINED_LAYERS).entries()
            )
            self._listings[version] = {
                name: int(retained_counts.get(name, 0))
                for name in self.partitions_in(folder)
            }
        return self._listings[version]

    def _partition_name(self) -> Column:
        return F.coalesce(
            F.col(self.partition_by).cast("string"), F.lit(NULL_PARTITION)
        )

    def _subfolder(self, version: int, partition: str) -> str:
        return f"version={version}" + (
            f"/{self.partition_by}={partition}" if self.partition_by else ""
        )
