"""End-to-end CLI tests that run the commands on folders of downloaded files, in the order a user would."""

import os
import re
from pathlib import Path

import pytest

from tests.support.league import make_roster_workbook
from winledger.cli import main
from winledger.registry import get_all_queries


@pytest.fixture
def run(spark, tmp_path, capsys, setting):
    setting("spark.sql.session.timeZone", "UTC")

    def run_command(*args, status=0):
        assert main([arg.replace("@", f"{tmp_path}/") for arg in args]) == status
        return capsys.readouterr().out

    return run_command


def put(path, content: bytes):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)


def test_end_to_end_pipeline_with_incremental_update(spark, run, tmp_path):
    put(
        tmp_path / "payroll/Owls-2024.xlsx",
        make_roster_workbook(2024, {1: 8e6, 2: 1e6}, 12e6),
    )
    put(
        tmp_path / "stats/batting.csv",
        b"IDfg,Season,Name,Team,PA,WAR,wRC+,wOBA,Def\n1,2024,Ann,OWL,600,4,120,.35,1\n",
    )
    put(
        tmp_path / "stats/pitching.csv",
        b"IDfg,Season,Name,Team,IP,WAR,ERA\n2,2024,Bo,OWL,90,2,3.5\n",
    )
    put(
        tmp_path / "teams.csv",
        b"team_id,team_name,abbreviation,league,division\nOWL,Owls,OWL,AL,East\n",
    )
    cost_query = "SELECT dollars_per_war AS Cost FROM team_war_value WHERE team = ? AND season = ?"

    run("extract-payroll", "@payroll", "@snapshots", "--strict")
    run("extract-stats", "@stats", "@snapshots")
    run("load", "@snapshots", "@raw")
    run("seed", "@teams.csv", "@raw")
    assert "duplicate_keys" in run("validate", "@raw", "@audit")
    run("build", "@raw", "@marts")
    assert "76 of 78 assertions hold" in run("check", "@marts", "@audit", status=1)
    assert "4 of 4 assertions hold" in run(
        "check", "@marts", "@audit", "--models", "dim_players"
    )
    assert "|1500000.0|" in run("sql", "@marts", cost_query, "Owls", "2024")

    run("extract-payroll", "@payroll", "@snapshots")
    run("load", "@snapshots", "@raw")
    assert "|  2|" in run(
        "sql", "@marts", "SELECT count(*) AS n FROM stg_payroll_players"
    )

    put(
        tmp_path / "revised/Owls-2024.xlsx",
        make_roster_workbook(2024, {1: 8e6, 2: 6e6}),
    )
    put(
        tmp_path / "late/batting.csv",
        b"IDfg,Season,Name,Team,PA,WAR\n1,2024,Ann,OWL,650,5\n",
    )
    run("merge-workbooks", "@revised", "@raw")
    assert "updated" in run("upsert-stats", "@late", "@raw")
    run("refresh-seasons", "@marts", "2024")
    assert "|2000000.0|" in run("sql", "@marts", cost_query, "Owls", "2024")

    run(
        "query",
        "player_leaderboard",
        "@marts",
        'player_types=["pitcher"]',
        "--output",
        "@board",
    )
    assert spark.read.parquet(str(tmp_path / "board")).select(
        "place", "player_id"
    ).collect() == [(1, "2")]
    superseded_paths = run("superseded", "@marts").split()
    assert len(superseded_paths) == 4 and all(
        os.path.isdir(path.removeprefix("file:")) for path in superseded_paths
    )


def test_help_lists_queries(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert "team_war_value" in capsys.readouterr().out


def test_missing_folder_prints_one_line_error(spark, tmp_path, capsys, setting):
    setting("spark.sql.session.timeZone", "UTC")
    assert (
        main(
            ["extract-payroll", str(tmp_path / "nowhere"), str(tmp_path / "snapshots")]
        )
        == 2
    )
    assert capsys.readouterr().err.startswith("winledger: There is no folder")


def test_every_query_is_documented():
    documented_queries = re.findall(
        r"^\| `(\w+)`",
        (Path(__file__).parents[1] / "docs" / "queries.md").read_text(),
        re.MULTILINE,
    )
    assert documented_queries == list(get_all_queries())
