import collections
import logging

import pytest

from tests.support import league
from tests.support.leaderboards import parse_valid_rows
from tests.support.snapshots import expected_snapshots
from tests.support.tables import (
    assert_same_rows,
    select_columns,
    collect_records,
    read_table_rows,
)
from winledger import schemas
from winledger.domain import STATS_KINDS, VOLUME_COLUMN
from winledger.plans import queries
from winledger.plans.payroll_extract import (
    SNAPSHOT_NAMES,
    RejectedWorkbook,
    extract_payroll,
)
from winledger.plans.stats_extract import extract_stats
from winledger.sources.store import Store


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_payroll_snapshots_include_every_valid_workbook(
    spark, request, tmp_path, tables
):
    location = request.getfixturevalue(tables)
    output_path = str(tmp_path / "snapshots")
    rows_by_file = collections.defaultdict(list)
    for table, rows in expected_snapshots(
        read_table_rows(location, "payroll_workbooks"), tmp_path / "plain"
    ).items():
        for row in rows:
            rows_by_file[
                SNAPSHOT_NAMES[table], row["source_file"], row["team"], row["season"]
            ].append(row)
    expected = []
    for key, rows in rows_by_file.items():
        amounts = [
            row.get("salary", row.get("amount", row.get("luxury_tax_payroll_estimate")))
            for row in rows
        ]
        non_null_amounts = [amount for amount in amounts if amount is not None]
        aggregates = {
            "row_count": len(rows),
            "total_amount": sum(non_null_amounts) if non_null_amounts else None,
            "future_rows": sum(
                bool(row.get("future_salaries") or row.get("future_amounts"))
                for row in rows
            ),
        }
        expected.append(
            dict(zip(["dataset", "source_file", "team", "season"], key)) | aggregates
        )

    for _ in range(2):
        assert_same_rows(
            queries.payroll_extract_job(spark, location, output_path), expected
        )
    for table, snapshot_name in SNAPSHOT_NAMES.items():
        assert (
            Store(spark, output_path).read(snapshot_name).schema
            == schemas.PAYROLL_SCHEMAS[table]
        )


def test_missing_folder_raises_and_empty_folder_writes_nothing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        extract_payroll(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    (tmp_path / "in").mkdir()
    extract_payroll(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_strict_mode_fails_before_writing(spark, awkward, tmp_path):
    with pytest.raises(RejectedWorkbook, match="4 rejected.*in/-2024.xlsx"):
        extract_payroll(spark, awkward, str(tmp_path / "out"), strict=True)
    assert not (tmp_path / "out").exists()


def test_hidden_and_empty_files_are_not_silently_skipped(spark, tmp_path):
    content = league.make_roster_workbook(2024, {1: 5.0})
    files = {
        "Owls-2024.xlsx": content,
        "_old 100%/Hawks #1-2024.xlsx": content,
        "_2024.xlsx": content,
    }
    files |= {
        "Crows-2024.xlsx": b"",
        "_a=1/Voles-2024.xlsx": content,
        ".x/_batting2.csv": b"IDfg,Season,PA\n1,2024,5",
    }
    for name, content in files.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(content)
    folders = str(tmp_path / "in"), str(tmp_path / "out")
    with pytest.raises(RejectedWorkbook, match="2 rejected"):
        extract_payroll(spark, *folders, strict=True)
    store = extract_payroll(spark, *folders)
    assert sorted(row.team for row in store.read("players").collect()) == [
        "Hawks #1",
        "Owls",
        "Voles",
    ]
    rejection_reasons = dict(
        store.read("rejected_files").select("file_path", "reason").collect()
    )
    assert rejection_reasons == {
        "_2024.xlsx": "no_team",
        "Crows-2024.xlsx": "unreadable",
    }
    assert extract_stats(spark, *folders)["batting"].rows == 1


def test_empty_snapshots_are_omitted_even_if_previous_run_wrote_them(
    spark, awkward, tmp_path
):
    extract_payroll(spark, awkward, str(tmp_path / "out"))
    (tmp_path / "in" / "deep").mkdir(parents=True)
    (tmp_path / "in" / "deep" / "Owls-2024.xlsx").write_bytes(
        league.make_roster_workbook(2024, {1: 5.0})
    )
    store = extract_payroll(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert sorted(store.names()) == ["players", "rejected_files"]
    assert store.read("players").select("team", "salary").collect() == [("Owls", 5)]


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_stats_snapshots_match_reference_parser_in_every_column(
    spark, request, tmp_path, tables
):
    location = request.getfixturevalue(tables)
    expected = []
    result_df = queries.stats_extract_job(spark, location, str(tmp_path))
    for kind in STATS_KINDS:
        parsed_rows = parse_valid_rows(
            read_table_rows(location, "leaderboard_exports"), kind
        )
        snapshot_df = Store(spark, str(tmp_path)).read(kind)
        schema_columns = [
            name
            for name in snapshot_df.columns
            if name in schemas.STATS_SCHEMAS[kind].names
        ]
        assert_same_rows(
            snapshot_df.select(schema_columns),
            select_columns([row for _, row in parsed_rows], *schema_columns),
        )
        for (_, path, _), row in parsed_rows:
            record = {
                **row,
                "kind": kind,
                "file_path": path,
                "volume": float(row[VOLUME_COLUMN[kind]]),
            }
            expected.append(
                {column: record.get(column) for column in result_df.columns}
            )
    assert_same_rows(result_df, expected)


def test_extract_stats_keeps_unknown_columns_and_warns_on_nonstandard_names(
    spark, tmp_path, caplog
):
    (tmp_path / "in" / "Batting").mkdir(parents=True)
    text = "﻿IDfg,Season,PA,Pace,x.y\n1,2019,5,007,a\n2,2021,5,008,b\n"
    (tmp_path / "in" / "Batting" / "page.csv").write_text(text, "utf-8")
    with caplog.at_level(logging.WARNING):
        summaries = extract_stats(
            spark, str(tmp_path / "in"), str(tmp_path / "out"), 2018, 2019
        )
    assert summaries == {"batting": (1, 5, ["x.y"]), "pitching": (0, 3, [])}
    assert "x.y" in caplog.text
    batting = collect_records(Store(spark, str(tmp_path / "out")).read("batting"))
    assert select_columns(batting, "idfg", "pace", "x.y") == [
        {"idfg": 1, "pace": "007", "x.y": "a"}
    ]
