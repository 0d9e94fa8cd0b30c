"""Entity resolution for players with missing ids, changed ids or inconsistently spelled names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_distinct,
    explode,
    floor,
    isnull,
    left,
    length,
    levenshtein,
    lit,
    lower,
    sequence,
    struct,
    substr,
    when,
    xxhash64,
)

from winledger.functions.text import clean_player_id, name_key
from winledger.operators.frames import filter_not_null, union_all
from winledger.operators.graphs import connected_components
from winledger.operators.joins import lookup_join, bloom_prefilter
from winledger.sources.scratch import materialize_scratch_table

_MAX_AGE = 100


def _with_deletion_variants(names: DataFrame, name_column: str) -> DataFrame:
    """Explode each name into itself and its single-character deletions, each hashed together with the season."""
    deleted_position = col("skipped")
    variant = concat(
        left(name_column, deleted_position - 1),
        substr(name_column, deleted_position + 1),
    )
    return names.withColumn(
        "skipped", explode(sequence(lit(0), length(name_column)))
    ).select("season", name_column, xxhash64("season", variant).alias("variant"))


def missing_id_matches(
    payroll: DataFrame, batting: DataFrame, pitching: DataFrame
) -> DataFrame:
    """Fuzzy-match staged payroll names that lack an id to same-season statistics ids, within edit distance 1.

    Uses symmetric delete blocking: names at most one edit apart share a deletion variant, so joining on the
    variants finds every match without a cross join. Names are deduplicated before the join, and a Bloom filter
    drops known-name variants that cannot match ahead of the shuffle.
    """
    names_without_id = materialize_scratch_table(
        payroll.filter(isnull("player_id"))
        .select("player_name", "season", name_key("player_name").alias("wanted"))
        .distinct(),
        "names-without-id",
    )
    known_names = union_all(
        stats.select("season", name_key("name").alias("known"), "idfg")
        for stats in (batting, pitching)
    ).filter(col("known") != "")
    known_variants = _with_deletion_variants(
        known_names.select("season", "known").distinct(), "known"
    )
    query_variants = _with_deletion_variants(
        names_without_id.filter("wanted != ''").select("season", "wanted").distinct(),
        "wanted",
    )
    query_variants = materialize_scratch_table(query_variants, "name-variants")
    fuzzy_matches = materialize_scratch_table(
        bloom_prefilter(known_variants, query_variants, "variant")
        .join(query_variants, ["season", "variant"])
        .select("season", "wanted", "known")
        .distinct()
        .withColumn("distance", levenshtein("wanted", "known", 1))
        .filter(col("distance") >= 0),
        "similar-names",
    )
    best_matches = (
        known_names.join(fuzzy_matches, ["season", "known"])
        .groupBy("season", "wanted", "distance")
        .agg(count_distinct("idfg").alias("candidates"), F.min("idfg").alias("idfg"))
        .groupBy("season", "wanted")
        .agg(F.min(struct("distance", "candidates", "idfg")).alias("best"))
    )
    return names_without_id.join(best_matches, ["season", "wanted"], "left").selectExpr(
        "player_name",
        "season",
        "best.distance",
        "coalesce(best.candidates, 0) as candidates",
        "if(best.candidates = 1, best.idfg, null) as matched_idfg",
    )


def player_identity_clusters(payroll_players: DataFrame) -> DataFrame:
    """Assign each distinct (id, name, birth year) record in the raw payroll to an identity cluster.

    Clusters are the connected components of records that share an id, or both a name and a birth year.
    Each record is linked to the minimum id for its name and birth year, which avoids generating all pairs.
    """
    age = col("age")
    birth_year = when(age.between(0, _MAX_AGE), col("season") - floor(age)).cast("int")
    identity_keys = payroll_players.select(
        clean_player_id(lower("player_id")).alias("id_key"),
        name_key("player").alias("name_key"),
        birth_year.alias("birth_year"),
    )
    records = materialize_scratch_table(identity_keys.distinct(), "identities")
    match_keys = ["name_key", "birth_year"]
    min_ids = (
        records.filter(col("name_key") != "")
        .groupBy(*match_keys)
        .agg(F.min("id_key").alias("least_id"))
    )
    linked = materialize_scratch_table(
        lookup_join(records, min_ids, match_keys), "linked-identities"
    )

    components = connected_components(
        filter_not_null(linked, "id_key", "least_id").select("id_key", "least_id")
    )
    clustered = lookup_join(
        linked.withColumn("node", coalesce("id_key", "least_id")), components, ["node"]
    ).select(*records.columns, coalesce("root", "node").alias("cluster_id"))
    cluster_sizes = clustered.groupBy("cluster_id").count()
    # A record that resolves to no id has no edges either, so it is a singleton cluster.
    return lookup_join(clustered, cluster_sizes, ["cluster_id"]).select(
        *clustered.columns, coalesce("count", lit(1)).alias("cluster_size")
    )
