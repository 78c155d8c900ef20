from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, raise_error

from halfstar.session import scoped_settings
from halfstar.sources.tables import create_literal_df
from halfstar.sources.versions import KeyedTable, VersionStore
from halfstar.sources.workspace import Scratch, materialize, get_shared_dir
from tests.helpers import assert_same_rows

SCHEMA = "name STRING, value INT"


def get_input_files(df):
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = get_input_files(materialize(spark.range(5)))
    assert files and all(
        f.is_relative_to(spark.conf.get("spark.checkpoint.dir")) for f in files
    )


def test_cluster_session_requires_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=sc))


def test_local_session_falls_back_to_temporary_checkpoint_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    dirs = [None]
    sc = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: dirs[-1],
        setCheckpointDir=dirs.append,
    )
    session = SimpleNamespace(conf={}, sparkContext=sc)
    assert Path(get_shared_dir(session)).parent == tmp_path
    assert get_shared_dir(session) == dirs[1]


def test_scratch_removes_only_its_own_tables(spark):
    materialized_df = materialize(spark.range(5))
    with Scratch(spark) as scratch:
        scratch_files = get_input_files(scratch.keep(materialized_df))
    assert not any(path.exists() for path in scratch_files)
    assert materialized_df.count() == 5


def test_scoped_settings_are_restored_on_exit(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxRecordsPerFile": "7",
    }
    with scoped_settings(spark, overrides):
        assert [spark.conf.get(name) for name in overrides] == ["3", "7"]
    assert [spark.conf.get(name, None) for name in overrides] == ["8", None]


def test_interrupted_write_is_not_published(spark, tmp_path):
    def write_then_fail(output_dir):
        spark.range(3).write.parquet(output_dir)
        raise InterruptedError

    store = VersionStore(spark, str(tmp_path))
    with pytest.raises(InterruptedError):
        store.publish(1, write_then_fail)
    assert store.published() == {}
    store.publish(1, spark.range(2).write.parquet)
    assert spark.read.parquet(store.published()[1]).count() == 2


@pytest.mark.parametrize("changes_per_snapshot", [2, 32])
def test_upserts_and_deletes_apply_to_snapshot_in_order(
    spark, tmp_path, changes_per_snapshot
):
    def make_df(*rows):
        return create_literal_df(spark, rows, SCHEMA)

    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["name"], changes_per_snapshot)
    assert table.version is None and table.read().isEmpty()
    table.create(make_df(("a", 1), ("b", 1), (None, 1)))
    table.change(make_df(("a", 2), ("c", 2), (None, 2)))
    table.change(make_df(("c", 3)), deletions=make_df(("b", 0), ("c", 0)))
    table.change(make_df(("b", 4)), deletions=make_df(("a", 0)))

    assert table.version == 3
    assert_same_rows(table.read(), [("b", 4), ("c", 3), (None, 2)])
    assert_same_rows(table.read(before=3), [("a", 2), ("c", 3), (None, 2)])
    assert_same_rows(table.read(before=2), [("a", 2), ("b", 1), ("c", 2), (None, 2)])
    keys_df = make_df(("a", 0), ("b", 0), (None, 0), ("z", 0))
    assert_same_rows(table.fetch(keys_df), [("b", 4), (None, 2)])
    assert_same_rows(table.fetch(keys_df, before=2), [("a", 2), ("b", 1), (None, 2)])
    with pytest.raises(FileExistsError):
        table.create(make_df())


def test_rewriting_snapshotted_version_is_idempotent(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["name"], changes_per_snapshot=1)
    table.create(create_literal_df(spark, [("a", 1), ("b", 1)], SCHEMA))
    for _ in range(2):
        updates_df = (
            table.read(before=1)
            .filter("name = 'a'")
            .withColumn("value", col("value") + 1)
        )
        table.change(updates_df, version=1)
    assert_same_rows(table.read(), [("a", 2), ("b", 1)])


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["name"])
    table.create(create_literal_df(spark, [("a", 1)], SCHEMA))
    failing_df = table.read().withColumn("value", raise_error("stopped").cast("int"))
    with pytest.raises(Exception, match="stopped"):
        table.change(failing_df)
    assert table.version == 0
    assert_same_rows(table.read(), [("a", 1)])
