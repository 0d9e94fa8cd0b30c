"""Diagnose the most common assertion failures and suggest fixes for the raw payroll data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_xor,
    col,
    count,
    count_distinct,
    length,
    lit,
    nullif,
    posexplode,
    size,
    split,
    struct,
    when,
    xxhash64,
)

from winledger.functions.numbers import null_to_zero
from winledger.functions.text import name_key
from winledger.operators.frames import row_digest, union_all
from winledger.operators.joins import lookup_join
from winledger.quality.rules import NamedTables
from winledger.sources.scratch import materialize_scratch_table


def _summarize_source_files(payroll_players: DataFrame) -> DataFrame:
    """Compute each file's row count, total salary, load count and order-independent ``content`` hash."""
    distinct_rows_df = (
        payroll_players.withColumn(
            "digest", row_digest(payroll_players.drop("source_file").schema)
        )
        .groupBy("source_file", "digest", "salary")
        .count()
    )
    content_hashes = (bit_xor(xxhash64(lit(salt), "digest")) for salt in range(2))
    return distinct_rows_df.groupBy("source_file").agg(
        array(*content_hashes).alias("content"),
        F.sum("count").alias("row_count"),
        F.min("count").alias("times_loaded"),
        null_to_zero(F.sum(col("salary") * col("count"))).alias("total_salary"),
    )


def repeated_loads(payroll_players: DataFrame) -> DataFrame:
    """Return the workbooks loaded into the payroll more than once, with the resulting ``excess_salary``.

    A file counts as loaded n times if each of its rows occurs at least n times. A file is a ``copy_of`` another
    if both contain the same rows. The shortest name is the original, since browsers append ' (1)' to copies.
    """
    files_df = materialize_scratch_table(
        _summarize_source_files(payroll_players), "file-contents"
    )
    shortest_name = F.min(struct(length("source_file"), "source_file"))["source_file"]
    originals_df = files_df.groupBy("content").agg(shortest_name.alias("original"))
    copy_of = nullif(col("original"), col("source_file"))
    deduplicated_salary = when(
        copy_of.isNull(), col("total_salary") / col("times_loaded")
    ).otherwise(0)
    return (
        lookup_join(files_df, originals_df, ["content"])
        .filter(copy_of.isNotNull() | (col("times_loaded") > 1))
        .select(
            "source_file",
            "row_count",
            "times_loaded",
            copy_of.alias("copy_of"),
            (col("total_salary") - deduplicated_salary).alias("excess_salary"),
        )
    )


def team_name_repairs(payroll_tables: NamedTables, dim_teams: DataFrame) -> DataFrame:
    """Suggest the most likely match for each payroll team name that is missing from ``dim_teams``.

    Team names are parsed from file names, so they may be padded, lowercased or truncated at an underscore.
    Candidates are exact matches ignoring case and whitespace, falling back to whole-word prefix matches.
    ``proposed_team`` is null unless there is exactly one candidate.
    """
    unmatched_df = (
        union_all(df.select("team", "source_file") for df in payroll_tables.values())
        .groupBy("team")
        .agg(
            count_distinct("source_file").alias("files"), count("*").alias("row_count")
        )
        .join(dim_teams, col("team") == col("team_name"), "left_anti")
        .withColumn("beginning", name_key("team"))
    )
    words = split(name_key("team_name"), " ")
    prefixes_df = dim_teams.select(
        "team_name", words.alias("words"), posexplode(words)
    ).select(
        "team_name",
        array_join(F.slice("words", 1, col("pos") + 1), " ").alias("beginning"),
        (col("pos") + 1 < size("words")).alias("is_cut_short"),
    )
    best_matches_df = (
        prefixes_df.groupBy("beginning", "is_cut_short")
        .agg(count("*").alias("candidates"), F.min("team_name").alias("team_name"))
        .groupBy("beginning")
        .agg(F.min(struct("is_cut_short", "candidates", "team_name")).alias("best"))
    )
    return unmatched_df.join(best_matches_df, "beginning", "left").selectExpr(
        "team",
        "files",
        "row_count",
        "coalesce(best.candidates, 0) as candidates",
        "best.is_cut_short",
        "if(best.candidates = 1, best.team_name, null) as proposed_team",
    )
