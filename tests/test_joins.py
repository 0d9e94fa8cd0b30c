"""Salted joins must return the same rows as unsalted joins and distribute hot keys across partitions."""

import random

import pytest
from pyspark.sql.functions import col, lit, raise_error, spark_partition_id

from tests.support.tables import assert_same_rows, collect_records
from winledger.operators.frames import literal_dataframe
from winledger.operators.joins import Salting, left_join, lookup_join
from winledger.operators.sizing import has_skewed_group
from winledger.session import ROWS_PER_TASK_KEY

JOIN_KEYS = ["player", "season"]


def side(spark, value_column, hot_players):
    """Build a join input with 50 random rows for players 0-39, one null-key row and 60 extra rows per hot player."""
    rng = random.Random(value_column)
    players = [rng.randrange(40) for _ in range(50)] + [None] + hot_players * 60
    rng.shuffle(players)
    rows = [(player, 2024, index % 7) for index, player in enumerate(players)]
    return literal_dataframe(spark, rows, f"player int, season int, {value_column} int")


def max_partition_fraction(df) -> float:
    sizes = [
        size
        for _, size in df.select(spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize(
    "hot_players",
    [
        ([], [], []),
        ([1, None], [], []),
        ([], [1, None], []),
        ([1], [2], [3]),
        ([1, 50], [1], [51]),
    ],
    ids=["none", "left", "right", "different on each side", "same on two sides"],
)
def test_left_join_matches_unsalted_joins(spark, setting, hot_players):
    setting(ROWS_PER_TASK_KEY, 50)
    payroll_df, batting_df, pitching_df = (
        side(spark, name, hot_keys)
        for name, hot_keys in zip(("pay", "bat", "arm"), hot_players)
    )
    expected_df = payroll_df.join(batting_df, JOIN_KEYS, "left").join(
        pitching_df, JOIN_KEYS, "left"
    )
    salted_sides = Salting.of_all_sides(
        payroll_df, [batting_df, pitching_df], JOIN_KEYS
    ).cut_sides
    assert salted_sides == [
        index for index, hot_keys in enumerate(hot_players) if hot_keys
    ]
    assert_same_rows(
        left_join(payroll_df, [batting_df, pitching_df], JOIN_KEYS),
        collect_records(expected_df),
    )


def test_unique_left_side_is_not_scanned_for_hot_keys(spark, setting):
    setting(ROWS_PER_TASK_KEY, 20)
    totals_df = side(spark, "pay", [1]).groupBy(*JOIN_KEYS).count()
    batting_df = side(spark, "bat", [1])
    left_join(
        totals_df.filter(raise_error("player").isNull()),
        [batting_df],
        JOIN_KEYS,
        left_is_unique=True,
    )
    assert_same_rows(
        left_join(totals_df, [batting_df], JOIN_KEYS, left_is_unique=True),
        collect_records(totals_df.join(batting_df, JOIN_KEYS, "left")),
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_unsalted_join(spark, setting, how):
    setting(ROWS_PER_TASK_KEY, 20)
    payroll_df = side(spark, "pay", [1, 50, None])
    totals_df = side(spark, "bat", [1]).groupBy(*JOIN_KEYS).count()
    assert_same_rows(
        lookup_join(payroll_df, totals_df, JOIN_KEYS, how),
        collect_records(payroll_df.join(totals_df, JOIN_KEYS, how)),
    )


def test_duplicate_hot_key_rows_are_distributed_across_partitions(spark, setting):
    setting(ROWS_PER_TASK_KEY, 1_000)
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    payroll_df = spark.range(0, 60_000, numPartitions=32).selectExpr(
        "if(id % 3 > 0, 7, id) as player", "2024 as season"
    )
    batting_df = spark.range(60_000).selectExpr("id as player", "2024 as season")
    assert (
        max_partition_fraction(
            payroll_df.join(batting_df.hint("merge"), JOIN_KEYS, "left")
        )
        > 0.66
    )
    assert max_partition_fraction(left_join(payroll_df, [batting_df], JOIN_KEYS)) < 0.25


def test_key_with_small_inputs_but_high_fanout_is_distributed_across_partitions(spark):
    players_df = spark.range(0, 500_000, numPartitions=1).selectExpr(
        "greatest(id, 199) as player"
    )
    df = players_df.withColumn("season", 2021 + col("player") % 5)
    joined_df = left_join(
        df, [df.withColumn("bat", lit(1)), df.withColumn("arm", lit(1))], JOIN_KEYS
    )
    assert joined_df.count() == 200**3 + 499_800
    assert max_partition_fraction(joined_df) < 0.25


def test_only_keys_with_significant_share_of_rows_are_hot_keys(spark, setting):
    setting(ROWS_PER_TASK_KEY, 2)
    df = spark.range(100_000).selectExpr("if(id < 30000, -1, id % 14000) as player")
    assert [
        row.player for row in Salting.of_one_side(df, ["player"]).hot_keys.collect()
    ] == [-1]


def test_skew_detection_depends_on_group_size_not_table_size(spark, setting):
    setting(ROWS_PER_TASK_KEY, 1_000)
    df = spark.range(100_000).selectExpr("id % 5 as season", "id % 20000 as player")
    assert has_skewed_group(df, ["season"]) and has_skewed_group(df, [])
    assert not has_skewed_group(df, ["player"])
