"""Append stores, partitioned stores, versioned tables and the shared folder."""

from datetime import date
from pathlib import Path
from shutil import copytree
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import assert_same_rows, get_data_file_mtimes
from ticketloom.sinks.folders import Folder
from ticketloom.sinks.stores import AppendStore, PartitionedStore
from ticketloom.sinks.versioned import VersionedTable
from ticketloom.workspace import materialize, scratch_space, shared_folder

SCHEMA = "n bigint, day date"
FIRST, SECOND = date(2026, 3, 1), date(2026, 3, 2)


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), SCHEMA)


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, tmp_path, SCHEMA, partition_by="day")


def add_up(counts):
    return counts.groupBy("day").agg(F.sum("n").alias("n"))


def test_append_is_idempotent_per_batch(spark, tmp_path, rows):
    store = AppendStore(spark, tmp_path, SCHEMA)
    assert store.read().isEmpty()
    for batch_id in (0, 1, 1):
        store.append(rows((batch_id, FIRST)), batch_id)
    assert_same_rows(store.read(), [(0, FIRST), (1, FIRST)])
    assert spark.read.parquet(str(tmp_path)).count() == 2


def test_partitioned_append_is_idempotent_per_batch(spark, tmp_path, rows):
    store = PartitionedStore(spark, tmp_path, SCHEMA, by="day")
    assert store.read().isEmpty()
    assert store.append(rows((1, FIRST)), 0) == {str(FIRST)}
    for _ in range(2):
        assert (
            store.append(rows((2, FIRST), (3, SECOND)), 1)
            == store.parts()
            == {str(FIRST), str(SECOND)}
        )
    assert_same_rows(store.read(), [(1, FIRST), (2, FIRST), (3, SECOND)])
    assert_same_rows(store.read([str(SECOND), "2030-01-01"]), [(3, SECOND)])


def test_publish_overwrites_only_affected_partitions(table, rows):
    table.publish(rows((1, FIRST), (2, SECOND), (3, None)))
    table.publish(rows((4, None)), replacing=[str(SECOND)])
    assert_same_rows(table.read(), [(1, FIRST), (4, None)])
    assert table.read([str(SECOND)]).isEmpty()


def test_merge_rewrites_only_affected_partitions_and_is_idempotent(table, rows):
    table.merge(rows((1, FIRST), (1, SECOND), (1, None)), add_up, 0)
    for _ in range(2):
        table.merge(rows((5, SECOND), (5, SECOND), (2, None)), add_up, 1)
    assert_same_rows(table.read(), [(1, FIRST), (11, SECOND), (3, None)])
    assert table.partitions()[str(FIRST)] == 0


def test_failed_write_leaves_table_unchanged(table, rows, tmp_path):
    table.publish(rows((1, FIRST)))
    mtimes_before = get_data_file_mtimes(tmp_path)
    with pytest.raises(PySparkException):
        table.publish(
            rows((2, FIRST)).withColumn(
                "n", F.raise_error("executor lost").cast("bigint")
            )
        )
    with pytest.raises(ZeroDivisionError):
        table.publish(rows((3, FIRST)), finish=Mock(side_effect=ZeroDivisionError))
    assert get_data_file_mtimes(tmp_path) == mtimes_before
    assert_same_rows(table.read(), [(1, FIRST)])


def test_publish_rejects_batch_id_reset(table, rows):
    table.publish(rows((1, FIRST)), 4)
    with pytest.raises(ValueError, match="checkpoint"):
        table.publish(rows((2, FIRST)), 0)


def test_retention_deletes_only_superseded_data_from_current_run(
    spark, table, rows, tmp_path
):
    table.publish(rows((0, FIRST)))
    previous_run_mtimes = get_data_file_mtimes(tmp_path)

    reopened_table = VersionedTable(
        spark, tmp_path, SCHEMA, partition_by="day", keep_versions=1
    )
    reopened_table.publish(rows((1, FIRST), (1, SECOND)))
    for number in range(2, 6):
        reopened_table.publish(rows((number, FIRST)))

    assert reopened_table.versions() == [0, 1, 4, 5]
    assert reopened_table.changed_in(1) == {str(SECOND)}
    assert previous_run_mtimes.items() <= get_data_file_mtimes(tmp_path).items()
    assert_same_rows(reopened_table.read(), [(5, FIRST), (1, SECOND)])


def test_read_does_not_depend_on_superseded_folders(spark, rows, tmp_path):
    table = VersionedTable(spark, tmp_path / "table", SCHEMA, partition_by="day")
    for version_rows in (
        [(1, FIRST)],
        [(2, FIRST), (2, SECOND), (2, None)],
        [(3, FIRST)],
    ):
        table.publish(rows(*version_rows))
    table.publish(rows(), replacing=[str(SECOND)])

    superseded_paths = {Path(folder.path) for folder in table.superseded()}
    assert len(superseded_paths) == 3

    def ignore_superseded(folder, names):
        return [name for name in names if Path(folder, name) in superseded_paths]

    copytree(tmp_path / "table", tmp_path / "slim", ignore=ignore_superseded)
    assert_same_rows(
        VersionedTable.open(spark, tmp_path / "slim").read(), [(3, FIRST), (2, None)]
    )


def test_open_raises_when_folder_has_no_versions(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        VersionedTable.open(spark, tmp_path)


def test_scratch_space_deletes_only_files_created_in_its_scope(spark, rows):
    (existing_file,) = materialize(rows((1, FIRST)).coalesce(1), "example").inputFiles()
    with scratch_space(spark):
        (scratch_file,) = materialize(
            rows((2, FIRST)).coalesce(1), "example"
        ).inputFiles()
        assert Folder(spark, scratch_file).exists()
    assert Folder(spark, existing_file).exists()
    assert not Folder(spark, scratch_file).exists()


def test_materialize_writes_to_shared_folder(spark, rows):
    materialized_df = materialize(rows((1, FIRST)), "example")
    assert all(
        shared_folder(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )
    assert_same_rows(materialized_df, [(1, FIRST)])


def make_session_without_shared_dir(master):
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_shared_folder(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_session_without_shared_dir(master))


def test_cluster_rejects_local_path_unless_configured_as_shared_mount():
    session = make_session_without_shared_dir("yarn")
    conf = {"spark.checkpoint.dir": "file:///scratch"}
    session.conf.get = conf.get
    with pytest.raises(RuntimeError, match="own disk"):
        shared_folder(session)
    conf["spark.ticketloom.sharedFolderIsMounted"] = "true"
    assert shared_folder(session) == "file:///scratch"


def test_local_session_defaults_to_temporary_folder():
    session = make_session_without_shared_dir("local[2]")
    shared_folder(session)
    assert Path(session.sparkContext.setCheckpointDir.call_args.args[0]).is_dir()
