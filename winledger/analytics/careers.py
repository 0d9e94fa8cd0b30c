"""Player career analytics: career totals, team history, trades, aging curves and tier transitions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from winledger.domain import (
    FIRST_SEASON,
    FULL_SEASON_VOLUME,
    LAST_SEASON,
    QUALIFYING_VOLUME,
    VOLUME_COLUMN,
)
from winledger.functions import metrics
from winledger.functions.numbers import deterministic_sum
from winledger.operators.frames import filter_not_null, union_tagged
from winledger.operators.joins import lookup_join
from winledger.operators.ordering import (
    ascending,
    descending,
    with_row_number,
    with_ranks,
)
from winledger.warehouse.players import team_shares


def next_season_value(
    value: Column | str, player_keys: Sequence[str] = ("player_id",)
) -> Column:
    """Return ``value`` from the player's row for ``season + 1``, or null if there is no such row.

    Requires one row per player and season, which also bounds each window partition to the length of a career.
    """
    career_window = Window.partitionBy(*player_keys).orderBy("season")
    return when(
        lead("season").over(career_window) == col("season") + 1,
        lead(value).over(career_window),
    )


def player_career_value(player_seasons: DataFrame) -> DataFrame:
    """Compute each player's career salary, career WAR and best season, ranked by career WAR."""
    careers = player_seasons.groupBy("player_id").agg(
        count("*").alias("seasons"),
        deterministic_sum("salary").alias("career_salary"),
        deterministic_sum("total_war").alias("career_war"),
        metrics.cost_per_war(
            deterministic_sum("salary"), deterministic_sum("total_war")
        ).alias("dollars_per_war"),
        F.min(struct(-col("total_war"), "season"))["season"].alias("best_season"),
    )
    return with_ranks(careers, [], {"war_rank": [descending("career_war")]})


def player_team_history(payroll: DataFrame) -> DataFrame:
    """Return one row per spell of consecutive seasons that a player spent on a team's payroll."""
    player_team_seasons = (
        filter_not_null(payroll, "player_id")
        .groupBy("player_id", "team", "season")
        .agg(F.max("salary").alias("salary"))
    )
    # Gaps and islands: season minus row number is constant across consecutive seasons.
    island_id = col("season") - row_number().over(
        Window.partitionBy("player_id", "team").orderBy("season")
    )
    spells = (
        player_team_seasons.withColumn("run", island_id)
        .groupBy("player_id", "team", "run")
        .agg(
            F.min("season").alias("first_season"),
            F.max("season").alias("last_season"),
            F.sum("salary").alias("salary_paid"),
        )
        .drop("run")
    )
    sort_keys = [ascending("first_season"), ascending("last_season"), ascending("team")]
    numbered_spells = with_row_number(spells, ["player_id"], sort_keys, "spell_no")
    latest_seasons = numbered_spells.groupBy("player_id").agg(
        F.max("last_season").alias("latest_season")
    )
    return lookup_join(numbered_spells, latest_seasons, ["player_id"]).selectExpr(
        *spells.columns,
        "int(spell_no) as spell_no",
        "last_season = latest_season as is_latest"
    )


def traded_player_war_split(
    payroll: DataFrame, batting: DataFrame, pitching: DataFrame
) -> DataFrame:
    """Allocate each traded player's WAR across teams pro rata by salary, falling back to an equal split."""
    return team_shares(payroll, batting, pitching, min_teams=2).drop("qualified")


def war_tier_transitions(
    player_seasons: DataFrame,
    first_season: int = FIRST_SEASON,
    last_season: int = LAST_SEASON,
) -> DataFrame:
    """Count season-to-season WAR tier transitions, using ``absent`` for players missing from the next season."""
    transitions = player_seasons.withColumn(
        "from_tier", metrics.war_tier("total_war")
    ).withColumn("to_tier", coalesce(next_season_value("from_tier"), lit("absent")))
    return (
        transitions.filter(col("season").between(first_season, last_season - 1))
        .groupBy("from_tier", "to_tier")
        .agg(count("*").alias("players"))
        .withColumn(
            "share",
            col("players") / F.sum("players").over(Window.partitionBy("from_tier")),
        )
    )


def aging_curve(stats: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the change in WAR per full season by kind and age, for players qualifying in consecutive seasons.

    Each season pair is weighted by the harmonic mean of its playing times, so the shorter season dominates.
    """

    def select_qualified_seasons(kind: str) -> DataFrame:
        volume = col(VOLUME_COLUMN[kind])
        rate = metrics.war_per_workload("war", volume, FULL_SEASON_VOLUME[kind])
        stat_line = struct(
            volume.cast("double").alias("volume"), "war", "age", rate.alias("rate")
        )
        qualified = filter_not_null(stats[kind], "age", "war").filter(
            volume >= QUALIFYING_VOLUME[kind]
        )
        return qualified.select("idfg", "season", stat_line.alias("line"))

    season_pairs = (
        union_tagged({kind: select_qualified_seasons(kind) for kind in stats}, "kind")
        .groupBy("kind", "idfg", "season")
        .agg(F.max("line").alias("this"))
        .withColumn("next", next_season_value("this", ["kind", "idfg"]))
        .filter(col("next").isNotNull())
    )
    weight = 2 / (1 / col("this.volume") + 1 / col("next.volume"))
    mean_change = F.sum(weight * (col("next.rate") - col("this.rate"))) / F.sum(weight)
    return (
        season_pairs.groupBy("kind", "this.age")
        .agg(count("*").alias("pairs"), mean_change.alias("mean_change"))
        .withColumn(
            "cumulative_change",
            F.sum("mean_change").over(Window.partitionBy("kind").orderBy("age")),
        )
    )
