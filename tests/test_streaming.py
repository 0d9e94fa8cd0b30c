"""Streaming results must match batch results regardless of micro-batch boundaries, input order and failures."""

import random
import time

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import league
from tests.support.snapshots import expected_snapshots
from tests.support.tables import (
    make_arrow_table,
    assert_same_rows,
    append_table_file,
    collect_records,
    read_table_rows,
    run_spec_query,
)
from tests.support.workbooks import read_grids
from winledger import schemas
from winledger.operators.frames import literal_dataframe
from winledger.plans.raw_load import find_snapshots, load_raw_tables
from winledger.sources.files import Location
from winledger.sources.store import Store
from winledger.streaming import (
    deltas,
    feeds,
    load_log,
    queries,
    runner,
    valuations,
    workbooks,
)

STREAMED_TABLES = {
    "stream_team_efficiency": ["payroll_players"],
    "stream_player_valuation": ["payroll_players", "batting", "pitching"],
    "stream_payroll_validation": ["payroll_players"],
    "stream_load_monitor": ["load_log"],
    "stream_load_retries": ["load_log"],
}


def run_micro_batches_with_crashes(
    spark, monkeypatch, query, location, streamed_tables, work_dir
):
    """Stream the shuffled tables in three batches, injecting one crash just before a commit and one just after."""
    source = work_dir / "source"
    target = str(work_dir / "target")
    rng = random.Random(8)
    for name in {"batting", "pitching", "dim_teams"} - set(streamed_tables):
        append_table_file(source, name, read_table_rows(location, name))
    shuffled_tables = {
        name: sorted(read_table_rows(location, name), key=lambda _: rng.random())
        for name in streamed_tables
    }
    original_create_text = Location.create_text

    def crash_before_commit(self, text):
        raise ConnectionError("made-up crash")

    def crash_after_commit(self, text):
        original_create_text(self, text)
        crash_before_commit(self, text)

    for batch_index, crash_fn in enumerate(
        [None, crash_before_commit, crash_after_commit]
    ):
        for name, rows in shuffled_tables.items():
            append_table_file(source, name, rows[batch_index::3])
        if crash_fn:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="made-up crash"
            ):
                patch.setattr(Location, "create_text", crash_fn)
                query(spark, str(source), target)
        result_df = query(spark, str(source), target)
    return result_df


@pytest.mark.parametrize("name", STREAMED_TABLES)
@pytest.mark.parametrize("tables", ["small_sample", "awkward"])
def test_stream_matches_batch_result_across_micro_batches_and_crashes(
    spark, request, setting, monkeypatch, tmp_path, tables, name
):
    setting(runner.NUM_BUCKETS_KEY, 3)
    location = request.getfixturevalue(tables)
    result_df = run_micro_batches_with_crashes(
        spark,
        monkeypatch,
        getattr(queries, name),
        location,
        STREAMED_TABLES[name],
        tmp_path,
    )
    assert_same_rows(result_df, run_spec_query(name, location))


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_ingest_keeps_latest_valid_workbook_per_team_season(
    spark, request, monkeypatch, tmp_path, tables
):
    location = request.getfixturevalue(tables)
    files = {
        file["file_path"]: file
        for file in read_table_rows(location, "payroll_workbooks")
    }
    latest_paths = {
        (row["team"], row["season"]): row["file_path"]
        for row in sorted(
            run_spec_query("file_listing", location),
            key=lambda row: (row["modified_at"], row["file_path"]),
        )
        if row["status"] == "ok"
        and read_grids(files[row["file_path"]]["file_bytes"]) is not None
    }
    snapshots = expected_snapshots(
        [files[path] for path in latest_paths.values()], tmp_path / "plain"
    )
    expected = []
    for (team, season), path in latest_paths.items():
        players, payments, totals = (
            [
                row
                for row in snapshots[table]
                if (row["team"], row["season"]) == (team, season)
            ]
            for table in schemas.PAYROLL_SCHEMAS
        )
        salaries = [row["salary"] for row in players if row["salary"] is not None]
        expected.append(
            {
                "team": team,
                "season": season,
                "file_path": path,
                "player_rows": len(players),
                "payment_rows": len(payments),
                "total_salary": sum(salaries) if salaries else None,
                "luxury_tax_payroll_estimate": (
                    totals[0]["luxury_tax_payroll_estimate"] if totals else None
                ),
            }
        )
    query = queries.stream_workbook_ingest
    assert_same_rows(
        run_micro_batches_with_crashes(
            spark, monkeypatch, query, location, ["payroll_workbooks"], tmp_path
        ),
        expected,
    )
    assert Store(spark, str(tmp_path / "target")).read("rejected_files").count() == 4


def test_ingests_workbook_files_from_initially_empty_folder(spark, tmp_path):
    inbox = tmp_path / "inbox"
    target = str(tmp_path / "raw")
    (inbox / "monday").mkdir(parents=True)
    assert queries.stream_workbook_ingest(spark, str(inbox), target).collect() == []
    (inbox / "monday" / "Tin Geese-2024.xlsx").write_bytes(
        league.make_roster_workbook(2024, {1: 5.0}, 7.0)
    )
    assert queries.stream_workbook_ingest(spark, str(inbox), target).collect() == [
        ("Tin Geese", 2024, "monday/Tin Geese-2024.xlsx", 1, 0, 5, 7)
    ]

    (inbox / "_old").mkdir()
    (inbox / "_old" / "Owls-2024.xlsx").write_bytes(
        league.make_roster_workbook(2024, {1: 5.0})
    )
    (inbox / "Crows-2024.xlsx").touch()
    for _ in range(2):
        assert {
            row.team
            for row in queries.stream_workbook_ingest(
                spark, str(inbox), target
            ).collect()
        } == {
            "Owls",
            "Tin Geese",
        }
        assert [
            row.file_path
            for row in Store(spark, target).read("rejected_files").collect()
        ] == ["Crows-2024.xlsx"]


def test_running_stream_detects_hidden_file_skipped_by_spark(spark, tmp_path):
    (inbox := tmp_path / "inbox").mkdir()
    target = Store(spark, str(tmp_path / "raw"))
    streaming_query = workbooks.ingest_workbooks(
        workbooks.create_workbook_feed(spark, str(inbox)),
        str(target.location),
        "1 second",
    )
    try:
        while streaming_query.isActive and not streaming_query.lastProgress:
            time.sleep(0.1)
        idle_version = target.latest_number()
        (inbox / ".Owls-2024.xlsx").touch()
        deadline = time.monotonic() + 90
        while (
            streaming_query.isActive
            and target.latest_number() == idle_version
            and time.monotonic() < deadline
        ):
            time.sleep(0.1)
    finally:
        streaming_query.stop()
    assert [row.file_path for row in target.read("rejected_files").collect()] == [
        ".Owls-2024.xlsx"
    ]


def test_streams_read_raw_tables_incrementally_and_fail_on_rewrite(
    spark, awkward, tmp_path
):
    landing_dir = tmp_path / "landing"
    raw_path = str(tmp_path / "raw")
    query_names = list(STREAMED_TABLES)[:3]
    Store(spark, raw_path).replace(
        "dim_teams", spark.read.parquet(f"{awkward}/dim_teams.parquet")
    )
    with pytest.raises(FileNotFoundError, match="no table payroll_players"):
        queries.stream_payroll_validation(spark, raw_path)

    for kind in ("batting", "pitching"):
        append_table_file(landing_dir, kind, read_table_rows(awkward, kind))
    for batch_index in (0, 1):
        append_table_file(
            landing_dir,
            "payroll_players",
            read_table_rows(awkward, "payroll_players")[batch_index::2],
        )
        load_raw_tables(spark, find_snapshots(spark, [str(landing_dir)]), raw_path)
        results = {
            name: getattr(queries, name)(spark, raw_path, str(tmp_path / "live"))
            for name in query_names
        }
    for name, result_df in results.items():
        assert_same_rows(result_df, run_spec_query(name, awkward))

    Store(spark, raw_path).replace(
        "payroll_players", Store(spark, raw_path).read("payroll_players")
    )
    with pytest.raises(StreamingQueryException, match="was rewritten"):
        queries.stream_team_efficiency(spark, raw_path, str(tmp_path / "live"))


def test_small_batch_writes_only_changed_valuations(spark, small_sample, tmp_path):
    source = tmp_path / "in"
    target = Store(spark, str(tmp_path / "out"))
    for name in ("payroll_players", "batting", "pitching"):
        append_table_file(source, name, read_table_rows(small_sample, name))
    assert (
        queries.stream_player_valuation(
            spark, str(source), str(target.location)
        ).count()
        > 500
    )
    initial_paths = target.current().paths(valuations.VALUATION_DELTAS)
    append_table_file(
        source,
        "payroll_players",
        read_table_rows(small_sample, "payroll_players")[::10][:20],
    )
    queries.stream_player_valuation(spark, str(source), str(target.location))
    *existing_paths, new_path = target.current().paths(valuations.VALUATION_DELTAS)
    assert (
        existing_paths == initial_paths
        and 0 < spark.read.parquet(new_path).count() <= 3 * 20
    )


def test_delta_compaction_limits_folder_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(deltas, "_FOLDERS_PER_MERGE", 3)
    store = Store(spark, str(tmp_path))
    folder_counts = []

    def get_latest_per_player(df):
        return deltas.get_latest_versions(df, ["player"])

    for batch_id in range(1, 12):
        batch_df = literal_dataframe(
            spark,
            [(batch_id % 4, batch_id), (None, batch_id)],
            f"player int, {deltas.VERSION_COLUMN} int",
        )
        with store.update() as update:
            update.ensure("changes", batch_df.schema)
            deltas.append_delta(
                update, "changes", batch_df, ["player"], get_latest_per_player
            )
        folder_counts.append(len(store.current().paths("changes")))
    assert folder_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2, 3]
    expected = {
        (0, 8),
        (1, 9),
        (2, 10),
        (3, 11),
        *((None, batch_id) for batch_id in range(1, 12)),
    }
    assert sorted(
        get_latest_per_player(store.read("changes")).collect(), key=hash
    ) == sorted(expected, key=hash)


def test_reads_files_with_mixed_integer_widths(spark, tmp_path):
    append_table_file(tmp_path, "dim_teams", [league.team("Owls")])
    append_table_file(tmp_path, "payroll_players", [league.pay("1", 1.0)])
    int32_table = make_arrow_table("payroll_players", [league.pay("2", 2.0)])
    int64_table = int32_table.set_column(
        int32_table.column_names.index("season"),
        "season",
        int32_table["season"].cast("int64"),
    )
    pq.write_table(
        int64_table, tmp_path / "payroll_players.parquet" / "from-pandas.parquet"
    )
    assert queries.stream_payroll_validation(spark, str(tmp_path)).collect() == [
        (2024, "accepted", 2, 3)
    ]


def test_late_arriving_stats_update_valuation(spark, tmp_path):
    def run_valuation_batch(**new_rows):
        for name in ("payroll_players", "batting", "pitching"):
            append_table_file(tmp_path / "in", name, new_rows.get(name, []))
        valuations_df = queries.stream_player_valuation(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        )
        return valuations_df.select("player_type", "dollars_per_war").collect()

    assert run_valuation_batch(payroll_players=[league.pay("1", 6e6)]) == [(None, None)]
    assert run_valuation_batch(batting=[league.bat(1, 2.0)]) == [("batter", 3e6)]
    assert run_valuation_batch(pitching=[league.make_pitching_row(1, 1.0)]) == [
        ("two_way", 2e6)
    ]


def test_late_attempt_merges_retry_episodes_across_week_boundary(spark, tmp_path):
    week_boundary_minutes = 5 * 24 * 60
    for minutes, status in ((-25, "Load failed"), (35, "Loaded"), (5, "Load failed")):
        append_table_file(
            tmp_path / "in",
            "load_log",
            [league.make_load_log_row(week_boundary_minutes + minutes, status)],
        )
    attempts_feed = feeds.create_table_feed(
        spark, str(tmp_path / "in"), "load_log", schemas.LOAD_LOG, files_per_batch=1
    )
    load_log.track_retries(attempts_feed, str(tmp_path / "out")).awaitTermination()
    (episode,) = collect_records(
        load_log.get_incidents(
            Store(spark, str(tmp_path / "out")).read(load_log.EPISODES)
        )
    )
    assert (episode["attempts"], episode["failures"], episode["resolved"]) == (
        3,
        2,
        True,
    )
