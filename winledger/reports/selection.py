"""Filter the marts by season or query them with user-supplied SQL."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_intersect,
    collect_list,
    inline,
    lit,
    map_from_entries,
    map_keys,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from winledger.operators.frames import filter_by_values

_LITERAL_OR_PERCENT_S = re.compile(
    r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`|--.*|(%s\b)"""
)


def resolve_season_requests(
    mart_df: DataFrame, requests: Mapping[str, Sequence[int] | None]
) -> DataFrame:
    """Return the seasons to display for each named request, with their ``position`` and ``row_count``.

    Requested seasons that exist in the mart are returned in request order. If none exist, the request falls
    back to all seasons, newest first, so that a stale bookmark never leads to an empty page.
    """
    counts_df = mart_df.groupBy("season").count()
    count_map_df = counts_df.agg(
        map_from_entries(collect_list(struct("season", "count"))).alias("sizes")
    )
    available_seasons = sort_array(map_keys("sizes"), asc=False)

    def resolve_request(
        request: str, requested_seasons: Sequence[int] | None
    ) -> Column:
        matched_seasons = array_intersect(
            lit(list(requested_seasons or ())).cast("array<int>"), available_seasons
        )
        seasons = when(size(matched_seasons) > 0, matched_seasons).otherwise(
            available_seasons
        )
        return struct(lit(request).alias("request"), seasons.alias("seasons"))

    return (
        count_map_df.select(
            "sizes",
            inline(array(*(resolve_request(*request) for request in requests.items()))),
        )
        .select("sizes", "request", posexplode("seasons").alias("index", "season"))
        .selectExpr(
            "request", "season", "index + 1 as position", "sizes[season] as row_count"
        )
    )


def season_selection(
    mart_df: DataFrame, seasons: Sequence[int] | None = None
) -> DataFrame:
    """Filter the mart to the given seasons, falling back to all rows if none match."""
    filtered_df = filter_by_values(mart_df, {"season": seasons or None})
    return mart_df if filtered_df.isEmpty() else filtered_df


def extract_sql_tokens(statement: str) -> set[str]:
    """Return a statement's lowercase word tokens, which include the names of all tables it reads."""
    return set(re.findall(r"\w+", statement.lower()))


def parameterized_sql(
    spark: SparkSession, statement: str, parameters: Sequence = ()
) -> DataFrame:
    """Run SQL with ``?`` or ``%s`` placeholders and return the result with lowercase column names.

    Spark binds the values after parsing, so they are never interpreted as SQL.
    """
    statement = _LITERAL_OR_PERCENT_S.sub(
        lambda match: "?" if match[1] else match[0], statement
    )
    result_df = spark.sql(statement, args=list(parameters))
    return result_df.toDF(*(name.lower() for name in result_df.columns))
