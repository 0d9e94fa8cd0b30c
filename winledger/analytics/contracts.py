"""Contract analytics: term and clause parsing, future obligations and free agent classes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    explode_outer,
    expr,
    flatten,
    get,
    greatest,
    lit,
    lower,
    nullif,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from winledger.domain import FREE_AGENT
from winledger.functions.future_years import parse_year
from winledger.functions.numbers import deterministic_sum, null_to_zero, ratio
from winledger.functions.text import clean_player_id, trim_space
from winledger.operators.frames import filter_not_null, union_all
from winledger.warehouse.players import PLAYER_SEASON_KEYS
from winledger.warehouse.teams import TEAM_SEASON_KEYS

# Relative tolerance before a listed average annual value (AAV) counts as a mismatch.
_AAV_TOLERANCE = 0.01

# Regex for each clause type. Order matters: the first match wins.
CLAUSE_TYPE_PATTERNS = {
    "buyout": r"buy[- ]?out",
    "opt_out": r"opts?[- ]?out",
    "vesting_option": r"\bvest(?:s|ing)?\b",
    "mutual_option": r"mutual\s+option",
    "player_option": r"player(?:'s)?\s+option",
    "club_option": r"(?:club|team)(?:'s)?\s+option",
    "limited_no_trade": r"(?:limited|partial|[0-9][- ](?:team|club))\s+no[- ]trade|no[- ]trade\s+list",
    "full_no_trade": r"no[- ]trade",
    "deferral": r"\bdefer",
    "signing_bonus": r"signing\s+bonus",
    "performance_bonus": r"\bbonus|\bincentive|\bescalator",
}

# Split clauses on semicolons, newlines and sentence-ending periods, and before a buyout attached to an option.
_CLAUSE_DELIMITER_PATTERN = (
    r"(?i)[;\n]|\.\s+(?=\S)"
    r"|(?:\bwith\s+(?:an?\s+)?|\bor\s+(?:an?\s+)?|,\s+|\()(?=(?:\$\S+\s+(?:million\s+)?)?buy[- ]?out)"
)
# Within a sentence, a comma or conjunction starts a new clause only if both sides contain a clause keyword.
_CLAUSE_KEYWORD_PATTERN = f"(?:{'|'.join(CLAUSE_TYPE_PATTERNS.values())})"
_CONJUNCTION_PATTERN = r"(?:,\s+(?:and\s+|plus\s+)?|\s(?:and|plus)\s+)"
_CLAUSE_PATTERN = rf"(?is)\G{_CONJUNCTION_PATTERN}?((?>.*?{_CLAUSE_KEYWORD_PATTERN}).*?(?={_CONJUNCTION_PATTERN}(?:(?!{_CONJUNCTION_PATTERN}).)*?{_CLAUSE_KEYWORD_PATTERN})|.+)"
_AMOUNT_PATTERN = (
    r"(?i)\$([0-9]+(?:,[0-9]{3})*(?:\.[0-9]+)?)(?:\s?([MK])(?:illion|M)?\b)?"
)
_YEAR_PATTERN = r"(?<![$0-9.,])(20[0-9]{2})(?![0-9])"
_CONDITION_PATTERN = r"(?i)\b([0-9]{1,3})[- ](plate appearance|inning|start|game|save|appearance|club|team)s?\b"


def _regexp_extract_or_null(text: Column | str, pattern: str, group: int = 1) -> Column:
    return nullif(regexp_extract(text, pattern, group), lit(""))


def _scale_to_dollars(digits: Column, unit: Column) -> Column:
    """Convert digits and an M/K unit to dollars, using scientific notation to avoid rounding error."""
    exponent = (
        when(unit.isin("M", "m"), "e6").when(unit.isin("K", "k"), "e3").otherwise("")
    )
    return concat(translate(digits, ",", ""), exponent).try_cast("double")


def _extract_dollar_amounts(text: Column | str, pattern: str) -> Column:
    """Extract all dollar amounts matching ``pattern``, which must capture the digits and then the unit."""
    return zip_with(
        *(regexp_extract_all(text, lit(pattern), group) for group in (1, 2)),
        _scale_to_dollars,
    )


def parse_contract_years(contract: Column | str) -> Column:
    """Parse the length in years from a contract string such as '3yr/$20.25M', or return null."""
    return _regexp_extract_or_null(contract, r"(?i)(?<![0-9])([0-9]{1,2}) *yr").cast(
        "int"
    )


def contract_terms(payroll_players: DataFrame) -> DataFrame:
    """Parse the length and value of each contract string, such as '3yr/$20.25M', and count AAV mismatches."""
    # Pre-aggregate so that parsing runs once per distinct (contract, aav) pair instead of once per row.
    contract_counts = (
        filter_not_null(payroll_players, "contract").groupBy("contract", "aav").count()
    )
    terms = contract_counts.withColumns(
        {
            "years": parse_contract_years("contract"),
            "total_value": get(
                _extract_dollar_amounts(
                    "contract", r"(?i)\$([0-9]+(?:\.[0-9]+)?)([MK])"
                ),
                0,
            ),
        }
    ).withColumn("annual_value", ratio("total_value", "years"))
    is_aav_mismatch = F.abs(col("aav") - col("annual_value")) > _AAV_TOLERANCE * col(
        "annual_value"
    )
    return terms.groupBy("contract").agg(
        F.sum("count").alias("row_count"),
        *(F.max(name).alias(name) for name in ("years", "total_value", "annual_value")),
        null_to_zero(F.sum(when(is_aav_mismatch, col("count")))).alias(
            "aav_mismatches"
        ),
    )


def contract_clauses(payroll_players: DataFrame) -> DataFrame:
    """Parse each player's contract notes into clauses with a type, year, amount and condition.

    The entire note is parsed, and unmatched text is classified as ``other``. A clause with multiple years or
    amounts yields one row for each, paired by position. A single amount is repeated for every year of an option
    or buyout, and appears once for other types. A buyout without a year inherits the years of the preceding
    option. Notes are deduplicated before parsing.
    """
    key_columns = ["player_id", "player_name", *TEAM_SEASON_KEYS]
    notes = (
        filter_not_null(payroll_players, "info")
        .withColumns(
            {"player_id": clean_player_id("player_id"), "player_name": col("player")}
        )
        .select(*key_columns, "info")
        .distinct()
    )
    parts = transform(
        split("info", _CLAUSE_DELIMITER_PATTERN),
        lambda part: regexp_extract_all(part, lit(_CLAUSE_PATTERN), 1),
    )
    clause_texts = F.filter(
        transform(flatten(parts), trim_space), lambda text: text != ""
    )
    texts_with_previous = transform(
        "texts",
        lambda text, index: struct(
            text.alias("text"), get("texts", index - 1).alias("previous")
        ),
    )
    clauses = notes.withColumn("texts", clause_texts).select(
        *key_columns, posexplode(texts_with_previous)
    )

    text = col("col.text")
    previous_text = col("col.previous")
    type_matches = (
        when(text.rlike(f"(?i){pattern}"), clause_type)
        for clause_type, pattern in CLAUSE_TYPE_PATTERNS.items()
    )
    is_option_buyout = (col("clause_type") == "buyout") & previous_text.rlike(
        r"(?i)option|\bvest"
    )
    year_source = when(
        is_option_buyout & ~text.rlike(_YEAR_PATTERN), previous_text
    ).otherwise(text)
    terms = clauses.withColumn(
        "clause_type", coalesce(*type_matches, lit("other"))
    ).withColumns(
        {
            "years": regexp_extract_all(year_source, lit(_YEAR_PATTERN), 1),
            "amounts": _extract_dollar_amounts(text, _AMOUNT_PATTERN),
        }
    )
    term_no = explode(
        sequence(lit(0), greatest(size("years"), size("amounts"), lit(1)) - 1)
    )
    is_yearly = "(clause_type like '%option' or clause_type = 'buyout')"
    return terms.withColumn("term_no", term_no).select(
        *key_columns,
        (col("pos") + 1).alias("clause_no"),
        "clause_type",
        expr("int(get(years, if(size(years) = 1, 0, term_no)))").alias("year"),
        expr(f"get(amounts, if(size(amounts) = 1 and {is_yearly}, 0, term_no))").alias(
            "amount"
        ),
        _regexp_extract_or_null(text, _CONDITION_PATTERN)
        .cast("int")
        .alias("threshold"),
        concat(
            lower(_regexp_extract_or_null(text, _CONDITION_PATTERN, 2)), lit("s")
        ).alias("threshold_unit"),
        text.alias("clause_text"),
    )


def explode_future_years(
    staged: DataFrame, future_column: str, *keep_columns: str
) -> DataFrame:
    """Explode a staged map column into one row per future year, with ``due_year``, ``amount`` and ``label``."""
    # Use explode_outer: with explode, Spark would parse the JSON a second time just to filter out empty maps.
    entries = staged.select(*keep_columns, explode_outer(future_column))
    years = entries.select(
        *keep_columns, parse_year("key").alias("due_year"), "value.*"
    )
    return years.filter(col("due_year") > col("season"))


def future_obligations(payroll: DataFrame, other_payments: DataFrame) -> DataFrame:
    """Sum each team's committed payments for every future year, as of each season."""
    salaries = explode_future_years(
        payroll, "future_salaries", *TEAM_SEASON_KEYS
    ).withColumnRenamed("amount", "salary")
    payments = explode_future_years(other_payments, "future_amounts", *TEAM_SEASON_KEYS)
    player_amount = null_to_zero(F.sum("salary"))
    other_amount = null_to_zero(F.sum("amount"))
    return (
        union_all(
            [filter_not_null(salaries, "salary"), filter_not_null(payments, "amount")]
        )
        .groupBy(*TEAM_SEASON_KEYS, "due_year")
        .agg(
            count("salary").alias("contracts"),
            player_amount.alias("player_amount"),
            other_amount.alias("other_amount"),
            (player_amount + other_amount).alias("total_amount"),
        )
    )


def free_agent_classes(payroll: DataFrame, player_seasons: DataFrame) -> DataFrame:
    """Aggregate player count, salary and WAR by upcoming free agency year, as of each season."""
    free_agency_years = (
        explode_future_years(
            filter_not_null(payroll, "player_id"),
            "future_salaries",
            *PLAYER_SEASON_KEYS,
        )
        .filter(col("label") == FREE_AGENT)
        .groupBy(*PLAYER_SEASON_KEYS)
        .agg(F.min("due_year").alias("free_year"))
    )
    return (
        player_seasons.join(free_agency_years, PLAYER_SEASON_KEYS)
        .groupBy("season", "free_year")
        .agg(
            count("*").alias("players"),
            F.sum("salary").alias("total_salary"),
            deterministic_sum("total_war").alias("total_war"),
            F.min(struct(-col("total_war"), "player_id"))["player_id"].alias(
                "top_player_id"
            ),
        )
    )
