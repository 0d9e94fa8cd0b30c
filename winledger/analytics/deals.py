"""Contract outcome analytics: arbitration raises, committed vs. paid salaries, and returns by contract length."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    exp,
    greatest,
    ln,
    struct,
    when,
)

from winledger.analytics.careers import next_season_value
from winledger.analytics.contracts import parse_contract_years, explode_future_years
from winledger.domain import ARBITRATION, GUARANTEED, LAST_SEASON, SALARY_CEILING
from winledger.functions import metrics
from winledger.functions.numbers import deterministic_sum, null_to_zero
from winledger.operators.frames import filter_not_null, union_all
from winledger.warehouse.players import PLAYER_SEASON_KEYS

# Relative tolerance within which a committed salary counts as paid in full.
_COMMITMENT_TOLERANCE = 0.01


def _suspect_salary_aggregates(
    is_suspect: Column, salary: Column, count_alias: str
) -> list[Column]:
    """Build count and salary aggregates for suspected data entry errors. Other metrics still include these rows."""
    flagged_salary = null_to_zero(F.sum(when(is_suspect, salary)))
    return [
        count_if(is_suspect).alias(count_alias),
        flagged_salary.alias("flagged_salary"),
    ]


def arbitration_raises(player_seasons: DataFrame) -> DataFrame:
    """Summarize arbitration raises by the previous season's contract status and WAR tier.

    ``typical_factor`` is the geometric mean of the new-to-old salary ratio. It requires positive salaries and is
    robust to occasional data entry errors. A player is flagged if either salary exceeds the salary ceiling.
    """
    arbitration_cases = (
        player_seasons.filter(col("salary") > 0)
        .withColumn("next", next_season_value(struct("contract_status", "salary")))
        .filter(col("next.contract_status") == ARBITRATION)
    )
    old_salary = col("salary")
    new_salary = col("next.salary")
    group_keys = [
        col("contract_status").alias("earlier_status"),
        metrics.war_tier("total_war").alias("earlier_tier"),
    ]
    return arbitration_cases.groupBy(*group_keys).agg(
        count("*").alias("players"),
        avg(old_salary).alias("mean_earlier_salary"),
        avg(new_salary - old_salary).alias("mean_raise"),
        exp(avg(ln(new_salary / old_salary))).alias("typical_factor"),
        count_if(new_salary < old_salary).alias("pay_cuts"),
        *_suspect_salary_aggregates(
            greatest(old_salary, new_salary) > SALARY_CEILING,
            new_salary,
            "flagged_players",
        ),
    )


def commitment_outcomes(
    payroll: DataFrame, last_season: int = LAST_SEASON
) -> DataFrame:
    """Reconcile each season's paid salaries against the commitments listed in the previous season.

    The ``outcome`` is ``paid``, ``raised``, ``cut``, or ``unpaid`` if no team lists a salary for the player.
    This measures the reliability of reported future obligations.
    """
    payroll_with_ids = filter_not_null(payroll, "player_id")
    promised = (
        explode_future_years(
            payroll_with_ids.filter(col("season") < last_season),
            "future_salaries",
            *PLAYER_SEASON_KEYS,
        )
        .filter("due_year = season + 1 and amount is not null")
        .selectExpr("player_id", "due_year as season", "amount")
    )
    paid = payroll_with_ids.groupBy(*PLAYER_SEASON_KEYS, "team").agg(
        F.max("salary").alias("pay")
    )
    commitments = (
        union_all([promised, paid])
        .groupBy(*PLAYER_SEASON_KEYS)
        .agg(F.max("amount").alias("promised"), F.sum("pay").alias("paid"))
        .filter(col("promised").isNotNull())
    )
    salary_diff = col("paid") - col("promised")
    outcome = (
        when(salary_diff.isNull(), "unpaid")
        .when(F.abs(salary_diff) <= _COMMITMENT_TOLERANCE * F.abs("promised"), "paid")
        .when(salary_diff > 0, "raised")
        .otherwise("cut")
    )
    return commitments.groupBy("season", outcome.alias("outcome")).agg(
        count("*").alias("players"),
        F.sum("promised").alias("promised_salary"),
        null_to_zero(F.sum("paid")).alias("paid_salary"),
    )


def contract_length_returns(payroll: DataFrame, player_seasons: DataFrame) -> DataFrame:
    """Compute cost per WAR and the number of seasons with non-positive WAR by guaranteed contract length.

    A player-season with multiple contracts is assigned to the longest. Seasons with a salary above the
    salary ceiling are flagged.
    """
    contract_lengths = (
        filter_not_null(payroll, "player_id", "contract")
        .filter(col("contract_status") == GUARANTEED)
        .groupBy(*PLAYER_SEASON_KEYS)
        .agg(F.max(parse_contract_years("contract")).alias("years"))
        .filter(col("years") > 0)
    )
    return (
        player_seasons.join(contract_lengths.hint("merge"), PLAYER_SEASON_KEYS)
        .groupBy("years")
        .agg(
            count("*").alias("player_seasons"),
            count_if(col("total_war") <= 0).alias("winless_seasons"),
            deterministic_sum("salary").alias("total_salary"),
            deterministic_sum("total_war").alias("total_war"),
            *_suspect_salary_aggregates(
                col("salary") > SALARY_CEILING, col("salary"), "flagged_seasons"
            ),
        )
        .withColumn(
            "dollars_per_war", metrics.cost_per_war("total_salary", "total_war")
        )
    )
