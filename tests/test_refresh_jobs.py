"""Tests for jobs that modify stored tables: builds, merges, and crash recovery."""

import pytest

from tests.support import league
from tests.support.leaderboards import parse_valid_rows
from tests.support.snapshots import expected_snapshots
from tests.support.tables import (
    assert_same_rows,
    make_dataframe,
    append_table_file,
    select_columns,
    collect_records,
    read_table_rows,
    run_spec_query,
    write_tables,
)
from tests.support.workbooks import expected_sheet_rows
from winledger import schemas
from winledger.domain import STATS_KINDS
from winledger.plans import merges, queries
from winledger.plans.end_to_end import STAGES, Refresh
from winledger.plans.raw_load import find_snapshots, load_raw_tables
from winledger.plans.warehouse_build import build_warehouse
from winledger.reports.queries import league_overview
from winledger.sources.store import Store, Transaction
from winledger.warehouse import MARTS, Warehouse


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def inject_crash_on_write(patch, table):
    original_append = Transaction.append

    def append_then_crash(self, name, df):
        result = original_append(self, name, df)
        if name == table:
            raise SimulatedCrash
        return result

    patch.setattr(Transaction, "append", append_then_crash)


def test_layers_build_independently_and_reports_read_stored_marts(
    spark, awkward, tmp_path
):
    build_warehouse(spark, awkward, str(tmp_path), ["staging"])
    assert Store(spark, str(tmp_path)).current().names() == []
    assert spark.table("stg_batting").count() == len(league.EDGE_CASE_TABLES["batting"])

    build_warehouse(spark, awkward, str(tmp_path), ["marts"])
    for name in MARTS:
        assert_same_rows(
            Store(spark, str(tmp_path)).read(name), run_spec_query(name, awkward)
        )
    assert all(
        "/team_war_value/" in path
        for path in Warehouse(spark, str(tmp_path))["team_seasons"].inputFiles()
    )
    assert_same_rows(
        league_overview(spark, str(tmp_path)),
        run_spec_query("league_overview", awkward),
    )


def test_failed_build_leaves_previous_mart_readable(
    spark, awkward, empty, tmp_path, monkeypatch
):
    build_warehouse(spark, awkward, str(tmp_path))
    inject_crash_on_write(monkeypatch, "team_war_value")
    with pytest.raises(SimulatedCrash):
        build_warehouse(spark, empty, str(tmp_path))
    assert_same_rows(
        Warehouse(spark, str(tmp_path))["team_war_value"],
        run_spec_query("team_war_value", awkward),
    )


def test_build_rejects_swapped_raw_and_mart_locations(spark, tmp_path):
    raw_path = write_tables(tmp_path / "raw")
    marts_path = str(tmp_path / "marts")
    build_warehouse(spark, raw_path, marts_path, ["staging"])
    with pytest.raises(ValueError, match="not the other way round"):
        build_warehouse(spark, marts_path, raw_path)


def test_merge_updates_all_payroll_tables_and_reapplies_after_full_reload(
    spark, tmp_path
):
    initial_tables = {
        "payroll_players": [league.pay("1", 1.0)],
        "payroll_summary": [league.summary(2.0)],
    }
    snapshots = find_snapshots(
        spark, [write_tables(tmp_path / "landing", **initial_tables)]
    )
    file = league.download(
        "Owls-2024.xlsx", league.make_roster_workbook(2024, {1: 5.0}, estimate=7.0)
    )
    raw_store = Store(spark, str(tmp_path / "raw"))
    for _ in range(2):
        load_raw_tables(
            spark,
            {table: snapshots[table] for table in initial_tables},
            str(raw_store.location),
            replace=True,
        )
        merges.merge_workbooks(
            raw_store,
            make_dataframe(spark, "payroll_sheet_rows", expected_sheet_rows([file])),
        )
        assert raw_store.read("payroll_players").select("salary").collect() == [(5,)]
        assert raw_store.read("payroll_summary").select(
            "luxury_tax_payroll_estimate"
        ).collect() == [(7,)]


def test_validation_stores_all_reports(spark, awkward, tmp_path):
    queries.raw_validation_job(spark, awkward, str(tmp_path))
    report_names = (
        "season_coverage",
        "key_coverage_diff",
        "duplicate_key_report",
        "salary_outliers",
        "rows_per_source_file",
    )
    for name in report_names:
        assert_same_rows(
            Store(spark, str(tmp_path)).read(name), run_spec_query(name, awkward)
        )


@pytest.mark.parametrize("arrival", [(1, 2, 2), (2, 1)])
def test_merge_keeps_latest_download_regardless_of_arrival_order(
    spark, tmp_path, arrival
):
    store = Store(spark, str(tmp_path))
    initial_rows = [league.pay("1", 0.0), league.pay("9", 9.0, season=2023)]
    store.replace(
        "payroll_players",
        make_dataframe(spark, "payroll_players", initial_rows),
        "season",
    )
    for minute in arrival:
        file = league.download(
            f"{9 - minute}/Owls-2024.xlsx",
            league.make_roster_workbook(2024, {1: minute}),
            minute,
        )
        merges.merge_workbooks(
            store,
            make_dataframe(spark, "payroll_sheet_rows", expected_sheet_rows([file])),
        )
    assert sorted(
        store.read("payroll_players").select("player_id", "salary").collect()
    ) == [("1", 2), ("9", 9)]
    assert store.read("payroll_players").schema == schemas.PAYROLL_PLAYERS


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_upsert_replaces_whole_rows_and_is_idempotent(spark, request, tmp_path, tables):
    location = request.getfixturevalue(tables)
    result = collect_records(queries.stats_upsert(spark, location, str(tmp_path)))
    queries.stats_upsert(spark, location, str(tmp_path))
    for kind in STATS_KINDS:
        lines = sorted(
            parse_valid_rows(read_table_rows(location, "leaderboard_exports"), kind),
            key=lambda line: line[0],
        )
        latest_by_key = {(row["idfg"], row["season"]): row for _, row in lines}
        existing = [
            ((row["idfg"], row["season"]), row)
            for row in read_table_rows(location, kind)
        ]
        existing_by_key = dict(existing)
        expected = [
            row | {"origin": "kept"}
            for key, row in existing
            if key not in latest_by_key
        ]
        expected += [
            row | {"origin": "updated" if key in existing_by_key else "inserted"}
            for key, row in latest_by_key.items()
        ]
        columns = ["idfg", "season", "name", "team", "war", "fb_pct_pitch", "origin"]
        assert_same_rows(
            select_columns([row for row in result if row["kind"] == kind], *columns),
            select_columns(expected, *columns),
        )
        assert_same_rows(
            Store(spark, str(tmp_path)).read(kind),
            select_columns(expected, *schemas.STATS_SCHEMAS[kind].names),
        )


@pytest.mark.parametrize(("tables", "season"), [("sample", 2025), ("awkward", 2024)])
def test_incremental_refresh_retried_after_crash_matches_full_rebuild(
    spark, request, tmp_path, monkeypatch, tables, season
):
    location = request.getfixturevalue(tables)
    target = str(tmp_path / "target")
    merged = select_columns(
        run_spec_query("merged_payroll", location), *schemas.PAYROLL_PLAYERS.names
    )
    payroll = [row for row in merged if row["season"] == season]
    payroll += [
        row
        for row in read_table_rows(location, "payroll_players")
        if row["season"] != season
    ]
    other_tables = {
        name: read_table_rows(location, name)
        for name in ("batting", "pitching", "payroll_summary", "dim_teams")
    }
    rebuild_path = write_tables(
        tmp_path / "rebuilt", payroll_players=payroll, **other_tables
    )

    queries.incremental_mart_refresh(spark, location, target, season=1999)
    mart_store = Store(spark, f"{target}/marts")
    initial_version = mart_store.current()
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_crash_on_write(patch, "team_war_value")
        queries.incremental_mart_refresh(spark, location, target, season)
    assert mart_store.current().contents == initial_version.contents

    for _ in range(2):
        result_df = queries.incremental_mart_refresh(spark, location, target, season)
        for name in MARTS:
            assert_same_rows(mart_store.read(name), run_spec_query(name, rebuild_path))
    rates = {
        row["season"]: row["league_avg_dollars_per_war"]
        for row in run_spec_query("dollars_per_war", rebuild_path)
    }
    expected = [
        row | {"league_avg_dollars_per_war": rates[row["season"]]}
        for row in run_spec_query("team_war_value", rebuild_path)
    ]
    assert_same_rows(result_df, select_columns(expected, *result_df.columns))
    for name in MARTS.keys() - {"dim_players"}:
        assert (
            mart_store.current().paths(name, [2023])
            == initial_version.paths(name, [2023])
            != []
        )
        assert mart_store.current().paths(name, [season]) != initial_version.paths(
            name, [season]
        )


def expected_team_mart(location, tmp_dir):
    payroll_tables = expected_snapshots(
        read_table_rows(location, "payroll_workbooks"), tmp_dir / "sheets"
    )
    other_tables = {
        name: read_table_rows(location, name)
        for name in ("batting", "pitching", "dim_teams")
    }
    return run_spec_query(
        "team_war_value",
        write_tables(tmp_dir / "extracted", **payroll_tables, **other_tables),
    )


def test_end_to_end(spark, sample, tmp_path):
    assert_same_rows(
        queries.end_to_end_refresh(spark, sample), expected_team_mart(sample, tmp_path)
    )


def test_completed_pipeline_reruns_only_on_new_input(spark, tmp_path):
    source = tmp_path / "in"
    target = str(tmp_path / "out")
    for name, rows in {
        "batting": [league.bat(1, 2.0)],
        "pitching": [],
        "dim_teams": [],
    }.items():
        append_table_file(source, name, rows)
    for teams in (["Geese"], ["Geese", "Owls"]):
        (source / f"{teams[-1]}-2024.xlsx").write_bytes(
            league.make_roster_workbook(2024, {1: 5.0})
        )
        mart_df = queries.end_to_end_refresh(spark, str(source), target)
        assert sorted(row.team for row in mart_df.collect()) == teams
    assert (
        queries.end_to_end_refresh(spark, str(source), target).inputFiles()
        == mart_df.inputFiles()
    )


def test_pipeline_resumed_after_crash_in_each_stage_matches_uninterrupted_run(
    spark, awkward, tmp_path, monkeypatch
):
    calls = []

    def inject_crash_once_after(stage):
        original_stage = getattr(Refresh, stage)

        def run_then_crash_once(self):
            original_stage(self)
            calls.append(stage)
            if calls.count(stage) == 1:
                raise SimulatedCrash

        monkeypatch.setattr(Refresh, stage, run_then_crash_once)

    for stage in STAGES:
        inject_crash_once_after(stage)
    for _ in STAGES:
        with pytest.raises(SimulatedCrash):
            Refresh(spark, awkward, str(tmp_path / "target")).run()
    pipeline = Refresh(spark, awkward, str(tmp_path / "target"))
    assert_same_rows(
        pipeline.run()["team_war_value"], expected_team_mart(awkward, tmp_path)
    )
    assert calls == [stage for stage in STAGES for _ in range(2)]
    assert Store(spark, pipeline.audit).read("assertion_outcomes").count() == 78
    assert Store(spark, pipeline.audit).read("validation_report").count() == 36
