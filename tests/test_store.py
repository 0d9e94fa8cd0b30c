from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from winledger.operators.frames import literal_dataframe
from winledger.session import run_concurrently
from winledger.sources.files import Location
from winledger.sources.scratch import (
    create_scratch_dir,
    scratch_scope,
    materialize_scratch_table,
    shared_folder,
)
from winledger.sources.sharing import export_tables, register_tables
from winledger.sources.store import WriteConflictError, Store


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "a store"))


@pytest.fixture
def rows(spark):
    return lambda *values: literal_dataframe(spark, values, "season int, team string")


def content(store, name="teams"):
    return sorted(map(tuple, store.read(name).collect()), key=str)


def test_replace_preserves_snapshot_for_existing_readers(store, rows):
    snapshot_df = store.replace(
        "teams", rows((2024, "Owls"), (None, "Moles")), "season"
    )
    store.replace("teams", rows((2025, "Geese")), "season")
    assert content(store) == [(2025, "Geese")]
    assert snapshot_df.count() == 2


def test_failed_update_commits_no_tables(store, rows):
    store.replace("teams", rows((2024, "Owls")))
    with pytest.raises(PySparkException), store.update() as update:
        update.replace("others", rows((2024, "Voles")))
        update.replace(
            "teams",
            rows((2025, "Geese"))
            .repartition(1)
            .withColumn("team", raise_error("team")),
        )
    assert store.current().names() == ["teams"]
    assert content(store) == [(2024, "Owls")]


def test_replacing_partition_with_empty_dataframe_deletes_its_rows(store, rows):
    store.replace("teams", rows((2024, "Owls")), "season")
    with store.update() as update:
        update.replace_partitions("teams", rows(), [2024])
    assert content(store) == []
    assert store.read("teams").columns == ["season", "team"]


def test_concurrent_updates_conflict_only_on_same_partition(store, rows):
    store.replace("teams", rows(), "season")
    with store.update() as outer, store.update() as inner:
        outer.append("teams", rows((2023, "Owls")))
        inner.append("teams", rows((2024, "Owls")))
    with pytest.raises(
        WriteConflictError
    ), store.update() as outer, store.update() as inner:
        outer.append("teams", rows((2024, "Voles")))
        inner.append("teams", rows((2024, "Geese")))
    assert content(store) == [(2023, "Owls"), (2024, "Geese"), (2024, "Owls")]


def test_superseded_folders_are_listed_and_retained(store, rows):
    store.replace("teams", rows((2024, "Owls")))
    old_paths = store.current().paths("teams")
    store.replace("teams", rows((2025, "Owls")), "season")
    assert store.superseded_folders() == old_paths
    assert Path(old_paths[0].removeprefix("file:")).is_dir()


def test_tables_can_be_exported_to_parquet_and_registered_in_catalog(
    spark, store, rows, tmp_path
):
    store.replace("teams", rows((2023, "Owls"), (2024, "Geese")), "season")
    store.replace("nothing", rows(), "season")
    export_tables(spark, str(store.location), str(tmp_path / "plain"))
    register_tables(spark, str(store.location), "dashboard")
    for name in ("teams", "nothing"):
        for df in (
            spark.read.parquet(f"{tmp_path}/plain/{name}.parquet"),
            spark.table(f"dashboard.{name}"),
        ):
            assert (df.columns, sorted(df.collect())) == (
                ["season", "team"],
                content(store, name),
            )


def test_reading_missing_table_raises_error_with_table_name(store):
    with pytest.raises(FileNotFoundError, match="no table teams"):
        store.read("teams")


def test_scratch_dir_is_created_under_checkpoint_dir(spark):
    assert create_scratch_dir(spark, "trial").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_scope_cleans_up_only_its_own_tables(spark, rows):
    def write_scratch_file(_=None) -> Path:
        return Path(
            materialize_scratch_table(rows((2024, "Owls")), "trial")
            .inputFiles()[0]
            .removeprefix("file://")
        )

    unscoped_file = write_scratch_file()
    with scratch_scope(spark):
        scoped_files = [
            write_scratch_file(),
            *run_concurrently(spark, write_scratch_file, range(2)),
        ]
        assert all(file.exists() for file in scoped_files)
    assert not any(file.exists() for file in scoped_files)
    assert unscoped_file.exists() and write_scratch_file().exists()


def test_temporary_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError), Location(
        spark, str(tmp_path)
    ).as_temporary_folder():
        pass
    assert tmp_path.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
