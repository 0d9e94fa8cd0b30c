import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support.league import bat, pay, team
from tests.support.tables import make_dataframe, write_tables
from winledger.plans.validation import ASSERTION_OUTCOMES_TABLE, check_models
from winledger.quality import queries
from winledger.quality.rules import (
    AcceptedValues,
    GroupCounts,
    NotNull,
    Relationship,
    RowCount,
    Unique,
)
from winledger.quality.suite import run_assertions
from winledger.session import ROWS_PER_TASK_KEY
from winledger.sources.store import Store


def test_valid_data_passes_all_assertions(spark, tmp_path):
    teams = [
        team(f"{number:03d} Owls", "AL" if number % 2 else "NL") for number in range(30)
    ]
    location = write_tables(
        tmp_path / "raw",
        dim_teams=teams,
        payroll_players=[pay("1", 1e6, "007 Owls")],
        batting=[bat(1, 2.0, team="007")],
    )
    check_models(spark, location, str(tmp_path / "audit"))
    outcomes = (
        Store(spark, str(tmp_path / "audit")).read(ASSERTION_OUTCOMES_TABLE).collect()
    )
    assert [outcome.failures for outcome in outcomes] == [0] * 78


@pytest.mark.parametrize(
    ("rule", "failures"),
    [
        (NotNull("league"), 2),
        (NotNull("team_id"), 0),
        (Unique("team_name"), 1),
        (Unique("league,division"), 2),
        (AcceptedValues("league", ["AL", "NL"]), 1),
        (Relationship("team_name", "known", "team_name"), 3),
        (Relationship("team_name", "known", "team_name", exempt=["Voles"]), 2),
        (RowCount(5), 0),
        (RowCount(30), 1),
        (GroupCounts("league", ["AL", "NL"], 2), 3),
    ],
    ids=str,
)
def test_suite_failure_count_matches_rule_violations(spark, rule, failures):
    teams = [
        team("Owls"),
        team("Owls"),
        team("Geese", None),
        team("Moles", None),
        team("Voles", "XL"),
    ]
    tables = {
        "teams": make_dataframe(spark, "dim_teams", teams),
        "known": make_dataframe(spark, "dim_teams", teams[2:4] * 2),
    }
    assert run_assertions(tables, {"teams": [rule]}).collect() == [
        ("teams", rule.kind, rule.column, failures)
    ]
    assert rule.violations(tables["teams"], tables).count() == failures


def test_exempt_team_codes_are_configurable(spark, awkward):
    unmatched_df = queries.check_relationship(
        spark, awkward, exempt_codes=["ZZZ"]
    ).where("model = 'stg_batting'")
    assert sorted(row.team for row in unmatched_df.collect()) == ["- - -", "SFG"]


def test_duplicate_loads_and_renamed_copies_are_detected_by_content(spark, tmp_path):
    owls = [pay("1", 5e6), pay("2", None)]
    geese = [pay("3", 2e6, "Geese"), pay("3", 2e6, "Geese"), pay("4", 1e6, "Geese")]
    renamed = [row | {"source_file": "Geese-2024 (1).xlsx"} for row in reversed(geese)]
    revised = [
        pay("1", 5e6, source_file="Owls-2024 (1).xlsx"),
        pay("2", 1.0, source_file="Owls-2024 (1).xlsx"),
    ]
    location = write_tables(
        tmp_path, payroll_players=owls * 3 + geese + renamed + revised
    )
    assert sorted(queries.repeated_loads(spark, location).collect()) == [
        ("Geese-2024 (1).xlsx", 3, 1, "Geese-2024.xlsx", 5e6),
        ("Owls-2024.xlsx", 6, 3, None, 10e6),
    ]


def test_team_name_repairs_require_unambiguous_match(spark, tmp_path):
    known_teams = [
        team(name)
        for name in ("Tin Geese", "Tin Owls", "Sea Voles", "Moles", "Moles Reserve")
    ]
    raw_names = ["Tin Geese", " tin  owls", "Tin", "Sea", "Se", "moles"]
    location = write_tables(
        tmp_path,
        dim_teams=known_teams,
        payroll_players=[pay("1", 1.0, name) for name in raw_names],
    )
    repairs_df = queries.team_name_repairs(spark, location).select(
        "team", "candidates", "proposed_team"
    )
    assert sorted(repairs_df.collect()) == [
        (" tin  owls", 1, "Tin Owls"),
        ("Se", 0, None),
        ("Sea", 1, "Sea Voles"),
        ("Tin", 2, None),
        ("moles", 1, "Moles"),
    ]


def test_unique_check_reports_duplicate_abbreviation(spark, tmp_path):
    location = write_tables(
        tmp_path, dim_teams=[team("Owls"), team("Owlets") | {"team_id": "OWT"}]
    )
    assert queries.check_unique(spark, location).collect() == [
        ("dim_teams", "abbreviation", "OWL", 2)
    ]


@pytest.mark.parametrize("keys, nulls", [(10_000, 0), (30_000, 0), (10_000, 20_000)])
def test_unique_check_bounds_keys_per_task_as_table_grows(spark, setting, keys, nulls):
    setting(ROWS_PER_TASK_KEY, 1000)
    players_df = spark.range(2 * keys + nulls).selectExpr(
        f"if(id < {2 * keys}, id div 2, null) as player"
    )
    df = players_df.selectExpr("player", "2021 + player % 5 as season")
    duplicates_pdf = (
        Unique("player,season")
        .violations(df, {})
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    assert sorted(duplicates_pdf["row_count"]) == [2] * keys + [nulls] * bool(nulls)
    assert duplicates_pdf["task"].value_counts().max() <= 4000
