import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support.league import bat, summary
from tests.support.tables import assert_same_rows, append_table_file, read_table_rows
from winledger import schemas
from winledger.plans.raw_load import (
    LOAD_LOG_TABLE,
    LoadFailed,
    create_raw_tables,
    find_snapshots,
    load_by_name,
    load_raw_tables,
)
from winledger.quality.queries import load_history
from winledger.sources.store import Store
from winledger.streaming.queries import stream_load_monitor


@pytest.fixture
def raw(spark, tmp_path):
    store = Store(spark, str(tmp_path / "raw"))
    with store.update() as txn:
        create_raw_tables(txn, {"payroll_summary": schemas.PAYROLL_SUMMARY})
    return store


def load_summaries(store, path) -> bool:
    with store.update() as txn:
        return load_by_name(txn, "payroll_summary", [str(path)])


def write_test_snapshot(path, **columns) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)
    return str(path)


def read_load_log(store, *columns):
    return (
        store.read(LOAD_LOG_TABLE)
        .orderBy("last_load_time", "file_name")
        .select(*columns)
        .collect()
    )


def load(spark, landing, target, **options):
    return load_raw_tables(
        spark, find_snapshots(spark, [str(landing)]), str(target), **options
    )


def test_raw_load_matches_source_and_is_idempotent(spark, awkward, tmp_path):
    for options in ({}, {}, {"replace": True}):
        loaded = load(spark, awkward, tmp_path, **options)
        for table in schemas.RAW_TABLES:
            assert_same_rows(loaded.read(table), read_table_rows(awkward, table))
    assert loaded.read(LOAD_LOG_TABLE).schema == schemas.LOAD_LOG
    assert load_history(spark, str(tmp_path)).count() == 5


def test_load_matches_columns_by_name_and_casts_values(raw, tmp_path):
    drifted_file = write_test_snapshot(
        tmp_path / "odd [1] 50%.parquet", extra=[1], SEASON=["2024"], Team=["Owls"]
    )
    assert load_summaries(raw, drifted_file)
    assert load_summaries(raw, drifted_file)
    assert raw.read("payroll_summary").collect() == [("Owls", 2024, None, None)]
    assert read_load_log(raw, "status", "rows_parsed", "rows_loaded") == [
        ("Loaded", 1, 1),
        ("Load skipped", None, 0),
    ]


@pytest.mark.parametrize(
    ("seasons", "culprit"),
    [(["2024", "soon", "later"], "soon"), ([2024.0, 2024.5, 3e9], "2024.5")],
)
def test_invalid_value_fails_all_files_in_snapshot(raw, tmp_path, seasons, culprit):
    write_test_snapshot(tmp_path / "in" / "a.parquet", season=seasons[:1])
    write_test_snapshot(tmp_path / "in" / "b.parquet", season=seasons)
    assert not load_summaries(raw, tmp_path / "in")
    assert raw.read("payroll_summary").count() == 0
    assert read_load_log(
        raw,
        "status",
        "rows_parsed",
        "rows_loaded",
        "error_count",
        "first_error_message",
    ) == [
        ("Load failed", 1, 0, 0, None),
        ("Load failed", 3, 0, 2, f"'{culprit}' in season is no int"),
    ]


def test_season_column_is_inferred_from_partition_directories(raw, tmp_path):
    write_test_snapshot(tmp_path / "in" / "season=2023" / "a.parquet", team=["Owls"])
    assert load_summaries(raw, tmp_path / "in")
    write_test_snapshot(tmp_path / "in" / "season=2024" / "a.parquet", team=["Geese"])
    assert load_summaries(raw, tmp_path / "in")
    assert sorted(raw.read("payroll_summary").select("season", "team").collect()) == [
        (2023, "Owls"),
        (2024, "Geese"),
    ]


def test_load_monitor_streams_new_load_log_entries(spark, tmp_path):
    append_table_file(tmp_path / "landing", "batting", [bat(1, 1.0), bat(2, 2.0)])
    for attempts in (1, 2):
        load(spark, tmp_path / "landing", tmp_path / "raw")
        hourly_df = stream_load_monitor(
            spark, str(tmp_path / "raw"), str(tmp_path / "watch")
        )
        assert hourly_df.selectExpr("sum(attempts)", "sum(rows_loaded)").first() == (
            attempts,
            2,
        )


def test_load_monitor_ignores_uncommitted_load(spark, raw, tmp_path):
    file = write_test_snapshot(tmp_path / "in" / "a.parquet", team=["Owls"])
    with pytest.raises(ConnectionError), raw.update() as txn:
        load_by_name(txn, "payroll_summary", [file])
        raise ConnectionError("made-up crash")
    assert stream_load_monitor(spark, str(raw.location)).collect() == []


def test_restart_loads_only_missing_files(spark, tmp_path):
    landing = tmp_path / "landing"
    target = tmp_path / "raw"
    append_table_file(landing, "batting", [bat(1, 1.0)])
    load(spark, landing, target)

    append_table_file(landing, "batting", [bat(2, 2.0)])
    append_table_file(landing, "payroll_summary", [summary(1.0)])
    # Simulate a truncated upload that is later retried.
    new_file = landing / "batting.parquet" / "part-00001.parquet"
    original_bytes = new_file.read_bytes()
    new_file.write_bytes(original_bytes[:100])
    with pytest.raises(LoadFailed, match="batting"):
        load(spark, landing, target)
    store = Store(spark, str(target))
    assert (store.read("batting").count(), store.read("payroll_summary").count()) == (
        1,
        1,
    )

    new_file.write_bytes(original_bytes)
    load(spark, landing, target)
    assert sorted(row.idfg for row in store.read("batting").collect()) == [1, 2]
    assert store.read("payroll_summary").count() == 1
    entries = read_load_log(store, "file_name", "status", "first_error_message")
    attempts = [
        (status, bool(error_message))
        for name, status, error_message in entries
        if name.endswith(new_file.name)
    ]
    assert attempts == [("Load failed", True), ("Loaded", False)]


def test_unreadable_snapshot_does_not_replace_table(spark, tmp_path):
    landing = tmp_path / "landing"
    target = tmp_path / "raw"
    append_table_file(landing, "batting", [bat(1, 1.0)])
    load(spark, landing, target)
    # Simulate a file that is not valid Parquet.
    (landing / "batting.parquet" / "part-00000.parquet").write_bytes(
        b"interrupted upload"
    )
    with pytest.raises(LoadFailed, match="batting"):
        load(spark, landing, target, replace=True)
    store = Store(spark, str(target))
    assert store.read("batting").count() == 1
    assert read_load_log(store, "status") == [("Loaded",), ("Load failed",)]


def test_failed_reload_preserves_existing_rows_and_can_be_retried(spark, tmp_path):
    landing = tmp_path / "landing"
    target = tmp_path / "raw"
    append_table_file(landing, "batting", [bat(1, 1.0)])
    load(spark, landing, target)
    append_table_file(landing, "batting", [bat(2, 2.0)])
    # Simulate a file with a valid footer but a corrupt first data page.
    new_file = landing / "batting.parquet" / "part-00001.parquet"
    original_bytes = new_file.read_bytes()
    new_file.write_bytes(original_bytes[:4] + b"\xff" * 40 + original_bytes[44:])
    with pytest.raises(LoadFailed, match="batting"):
        load(spark, landing, target, replace=True)
    store = Store(spark, str(target))
    assert store.read("batting").select("idfg").collect() == [(1,)]
    assert read_load_log(store, "status") == [
        ("Loaded",),
        ("Load failed",),
        ("Load failed",),
    ]

    new_file.write_bytes(original_bytes)
    assert load(spark, landing, target, replace=True).read("batting").count() == 2
