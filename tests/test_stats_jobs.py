"""Tests for the stats jobs: type inference, schema evolution, late-data restatement and mart descriptions."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support.league import bat, make_export_row, pay, team
from tests.support.tables import (
    assert_same_rows,
    collect_records,
    run_spec_query,
    write_tables,
)
from winledger.plans import queries, restatement
from winledger.plans.stats_extract import extract_stats
from winledger.sources.sharing import register_tables
from winledger.sources.store import Store
from winledger.warehouse import MARTS


def csv(*rows) -> str:
    return "\n".join(",".join(map(str, row)) for row in rows)


def test_full_width_export_uses_existing_table_schema(spark, tmp_path):
    measures = {f"m{i}": [1, 1.0, "1"][i % 3] for i in range(317)}
    row = {"idfg": 7, "season": 2024, "pa": 9, **measures}
    csv_text = csv([*row, "OBP"], [7, 2024, 9, *[1] * len(measures), ".300"])
    location = write_tables(
        tmp_path / "in",
        leaderboard_exports=[make_export_row("wide.csv", "batting", csv_text)],
    )
    pq.write_table(pa.Table.from_pylist([row]), f"{location}/batting.parquet")
    extract_stats(spark, location, str(tmp_path / "out"))
    snapshot_df = Store(spark, str(tmp_path / "out")).read("batting")
    assert snapshot_df.dtypes[:321] == [
        *spark.read.parquet(f"{location}/batting.parquet").dtypes,
        ("obp", "string"),
    ]
    assert snapshot_df.first()[:321] == (*row.values(), ".300")


def test_file_with_thousands_of_columns_preserves_rows_and_overflow_fields(
    spark, tmp_path
):
    wide_csv = csv(
        ["IDfg", "Season", "PA", *range(5100), "WAR"],
        [2, 2024, 5, *range(5100), 1.5],
        [3, 2020, 5, "x"],
    )
    files = [
        make_export_row(
            "good.csv", "batting", csv(["IDfg", "Season", "PA"], [1, 2024, 5])
        ),
        make_export_row("wide.csv", "batting", wide_csv),
    ]
    location = write_tables(tmp_path / "in", leaderboard_exports=files)
    assert extract_stats(spark, location, str(tmp_path / "out"))["batting"] == (
        2,
        4,
        [],
    )
    output_store = Store(spark, str(tmp_path / "out"))
    assert dict(output_store.read("batting").select("idfg", "war").collect()) == {
        1: None,
        2: 1.5,
    }
    overflow_df = output_store.read("overflow_fields").select(
        "kind", "_file_path", "_line_no", "column_name", "field"
    )
    assert sorted(overflow_df.collect()) == sorted(
        ("batting", "wide.csv", 1, str(n), str(n)) for n in range(5100)
    )

    report_df = queries.stats_schema_evolution(
        spark, location, str(tmp_path / "typed")
    ).filter("status = 'overflow'")
    expected = [
        ("batting", str(n), "overflow", 1, "bigint", "string") for n in range(5100)
    ]
    assert sorted(report_df.collect()) == sorted(expected)


def test_schema_evolution_infers_new_column_types_and_is_idempotent(spark, tmp_path):
    first_csv = csv(
        ["IDfg", "Season", "PA", "WAR", "R", "AVG", "Pos", "Huge", "Blank"],
        [1, 2024, 5, 2, 10, ".3", "1", 2**63, "--"],
        [2, 2024, 5, "x", "--", "-3e2", " 2"],
        [3, 2020, 5, 1, "dropped with its line"],
    )
    files = [
        make_export_row("a.csv", "batting", first_csv),
        make_export_row("b.csv", "batting", csv(["IDfg", "Season", "PA", "Unused"])),
    ]
    location = write_tables(
        tmp_path / "in", leaderboard_exports=files, batting=[bat(9, 1.5)]
    )
    report_df = queries.stats_schema_evolution(spark, location, str(tmp_path))
    assert {
        row[1]: row[2:]
        for row in report_df.filter("kind = 'batting' and status != 'absent'").collect()
    } == {
        "idfg": ("known", 2, "bigint", "bigint"),
        "season": ("known", 2, "bigint", "int"),
        "pa": ("known", 2, "bigint", "bigint"),
        "war": ("known", 2, "string", "double"),
        "r": ("added", 1, "bigint", "bigint"),
        "avg": ("added", 2, "double", "double"),
        "pos": ("added", 2, "string", "string"),
        "huge": ("added", 1, "double", "double"),
        "blank": ("added", 0, None, "string"),
    }
    assert (
        report_df.filter(
            "status = 'absent' and value_count = 0 and inferred_type is null"
        ).count()
        == 117 - 4 + 116
    )

    raw_store = Store(spark, str(tmp_path / "raw"))
    evolved_contents = raw_store.current().contents
    queries.stats_schema_evolution(spark, location, str(tmp_path))
    assert raw_store.current().contents == evolved_contents
    assert raw_store.read("batting").select("idfg", "war", "r").collect() == [
        (9, 1.5, None)
    ]
    snapshot_df = Store(spark, str(tmp_path / "snapshots")).read("batting")
    assert sorted(snapshot_df.select("idfg", "r", "avg").collect()) == [
        (1, 10, 0.3),
        (2, None, -300),
    ]


def test_restatement_applies_late_rows_of_any_season_to_marts_after_failed_run(
    spark, tmp_path, monkeypatch
):
    payroll = [
        pay("1", 2e6),
        pay("2", 2e6, "Geese"),
        pay("1", 3e6, season=2026),
        pay("1", 1e6, season=2023),
    ]
    base_tables = {"payroll_players": payroll, "dim_teams": [team("Owls")]}
    unchanged_rows = [bat(2, 2.0), bat(1, 1.0, season=2023)]
    late_csv = csv(
        ["IDfg", "Season", "PA", "WAR"],
        [1, 2024, 500, 4],
        [1, 2026, 500, 1],
        [1, 2019, 500, 9],
    )
    files = [make_export_row("late.csv", "batting", late_csv)]
    location = write_tables(
        tmp_path / "in",
        batting=[bat(1, 1.0), *unchanged_rows],
        leaderboard_exports=files,
        **base_tables,
    )
    rebuilt_location = write_tables(
        tmp_path / "rebuilt",
        batting=[bat(1, 4.0), bat(1, 1.0, season=2026), *unchanged_rows],
        **base_tables,
    )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(restatement, "refresh_seasons", lambda *_: 1 / 0)
        queries.stats_restatement_job(spark, location, str(tmp_path / "out"))
    assert sorted(
        queries.stats_restatement_job(spark, location, str(tmp_path / "out")).collect()
    ) == [
        ("Geese", 2024, 0, 2e6, 2e6, 2, 2, 1, 2, 7.5e5),
        ("Owls", 2023, 0, 1e6, 1e6, 1, 1, 1, 1, 1e6),
        ("Owls", 2024, 1, 2e6, 2e6, 1, 4, 2, 1, 7.5e5),
        ("Owls", 2026, 1, None, 3e6, None, 1, None, 1, 3e6),
    ]
    for name in MARTS:
        assert_same_rows(
            Store(spark, str(tmp_path / "out" / "marts")).read(name),
            run_spec_query(name, rebuilt_location),
        )


def test_published_marts_include_table_and_column_descriptions(
    spark, awkward, tmp_path
):
    entries = collect_records(
        queries.mart_data_dictionary(spark, awkward, str(tmp_path))
    )
    assert len(entries) == 95 and all(
        " " in entry["description"] and entry["model_description"] for entry in entries
    )
    marts = {name: run_spec_query(name, awkward) for name in MARTS}
    for entry in entries:
        values = [row[entry["column_name"]] for row in marts[entry["model"]]]
        assert (entry["row_count"], entry["null_count"]) == (
            len(values),
            values.count(None),
        )
    dim_players_entries = [
        entry for entry in entries if entry["model"] == "dim_players"
    ]
    column_metadata = {
        entry["column_name"]: (entry["data_type"], entry["assertions"])
        for entry in dim_players_entries
    }
    assert (column_metadata["player_id"], column_metadata["last_season"]) == (
        ("string", 2),
        ("int", 0),
    )

    session = spark.newSession()
    register_tables(session, str(tmp_path), "described")
    comments = {
        column.name: column.description
        for column in session.catalog.listColumns("described.dim_players")
    }
    assert comments == {
        entry["column_name"]: entry["description"] for entry in dim_players_entries
    }
    assert (
        session.catalog.getTable("described.dim_players").description
        == dim_players_entries[0]["model_description"]
    )
