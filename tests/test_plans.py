"""Tests for the physical plan properties that the jobs need to scale to large tables."""

import re

import pytest

from winledger.plans.warehouse_build import build_warehouse
from winledger.registry import get_all_queries
from winledger.warehouse import Warehouse

MAX_STATS_SCAN_COLUMNS = 9


@pytest.fixture
def plan_of(capsys, setting):
    setting("spark.sql.maxMetadataStringLength", 10_000)

    def capture_plan(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def get_scanned_columns(plan: str) -> list[list[str]]:
    return [
        re.findall(r"(\w+):", fields)
        for fields in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


def test_valuations_join_prunes_columns_and_shuffles_each_table_once(
    spark, sample, plan_of
):
    plan = plan_of(Warehouse(spark, sample)["valuations"])
    assert max(map(len, get_scanned_columns(plan))) == MAX_STATS_SCAN_COLUMNS
    assert not {"info", "future_salaries"} & {
        name for scan in get_scanned_columns(plan) for name in scan
    }
    assert (
        len(get_scanned_columns(plan)) == len(re.findall(r"\) \w*Exchange", plan)) == 3
    )


def test_dollars_per_war_reuses_materialized_join_for_market_rates(
    spark, sample, plan_of
):
    plan = plan_of(Warehouse(spark, sample)["dollars_per_war"])
    assert get_scanned_columns(plan)[1:] == [["season", "salary", "total_war"]]
    assert len(re.findall(r"\) BroadcastExchange", plan)) == 1
    assert not re.search("Window|SortMergeJoin", plan)


def test_unique_key_check_does_not_recompute_join_per_mart(
    spark, small_sample, plan_of
):
    assert "Join" not in plan_of(
        get_all_queries()["check_unique_combination"](spark, small_sample)
    )


def test_ranking_large_tables_avoids_shuffle_joins(
    spark, small_sample, as_if_huge, plan_of
):
    assert not re.search(
        "SortMergeJoin|ShuffledHashJoin",
        plan_of(get_all_queries()["load_history"](spark, small_sample)),
    )


def test_team_totals_join_once_and_skip_market_rates(spark, sample, plan_of):
    plan = plan_of(Warehouse(spark, sample)["team_seasons"])
    assert len(get_scanned_columns(plan)) == 4
    assert len(re.findall(r"\) Exchange", plan)) == 4


def test_top_k_limit_is_applied_before_shuffle(spark, sample, plan_of):
    assert re.search(
        r"row_number\(\), 20, Partial",
        plan_of(get_all_queries()["value_analysis"](spark, sample)),
    )


def test_stored_mart_supports_partition_pruning_and_predicate_pushdown(
    spark, awkward, tmp_path, plan_of
):
    build_warehouse(spark, awkward, str(tmp_path))
    plan = plan_of(
        Warehouse(spark, str(tmp_path))["dollars_per_war"].where(
            "season = 2023 and team = 'Owls'"
        )
    )
    assert re.search(r"PartitionFilters: \[.*= 2023", plan)
    assert re.search(r"PushedFilters: \[.*EqualTo\(team,Owls\)", plan)


@pytest.mark.parametrize(
    "name",
    [
        "stg_payroll_players",
        "extract_players",
        "normalize_column_names",
        "player_seasons",
        "quality_suite_staging",
        "wide_stats_profile",
        "display_formats",
        "season_selection",
        "contract_clause_extraction",
        "team_name_repairs",
    ],
)
def test_plans_avoid_python_udfs_and_non_equi_joins(spark, small_sample, plan_of, name):
    plan = plan_of(get_all_queries()[name](spark, small_sample))
    assert not re.search(
        "EvalPython|InPandas|InArrow|CartesianProduct|NestedLoopJoin", plan
    )


def test_queries_do_not_modify_session_config(spark, awkward):
    conf_before = spark.conf.getAll
    get_all_queries()["team_war_value"](spark, awkward).collect()
    assert spark.conf.getAll == conf_before
