import random
import statistics

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.support.models import (
    reference_connected_components,
    huber_gradient,
    reference_pagerank,
)
from tests.support.tables import assert_same_rows, collect_records
from winledger.operators import graphs, ordering
from winledger.operators.clustering import k_means
from winledger.operators.frames import literal_dataframe
from winledger.operators.neighbours import nearest_neighbours
from winledger.operators.ordering import ascending, descending
from winledger.operators.statistics import (
    bootstrap_means,
    exact_median,
    fit_huber_regression,
)
from winledger.session import ROWS_PER_TASK_KEY


@pytest.fixture(params=[1_000_000, 20], ids=["in one task", "sliced"])
def any_size(request, setting):
    setting(ROWS_PER_TASK_KEY, request.param)


@pytest.fixture(scope="module")
def scores():
    """Return skewed rows: about half share a group, a third share a score, and some have a null group or score."""
    rng = random.Random(1)
    groups = ["hot"] * 3 + ["a", "b", None]
    values = [7] * 30 + [None] * 5 + list(range(55))
    return [
        (rng.choice(groups), rng.choice(values), row_id) for row_id in range(600)
    ] + [("lone", 1, 600)]


def make_scores_df(spark, scores):
    return literal_dataframe(spark, scores, "team string, score int, id int")


def descending_nulls_last_key(score):
    return (score is None, -(score or 0))


@pytest.mark.parametrize("groups", [["team"], []])
def test_with_ranks_matches_reference_ranking(spark, any_size, scores, groups):
    ranked_df = ordering.with_ranks(
        make_scores_df(spark, scores), groups, {"rank": [descending("score")]}
    )

    def expected_rank(team, score):
        group_scores = (
            other for other_team, other, _ in scores if not groups or other_team == team
        )
        return 1 + sum(
            descending_nulls_last_key(other) < descending_nulls_last_key(score)
            for other in group_scores
        )

    assert sorted(ranked_df.select("id", "rank").collect()) == [
        (id, expected_rank(team, score)) for team, score, id in scores
    ]


def test_row_number_and_running_minimum_follow_sort_order(spark, any_size, scores):
    order = [descending("score"), ascending("id")]
    numbered_df = ordering.with_row_number(
        make_scores_df(spark, scores), ["team"], order, "place"
    )
    result = ordering.with_preceding_aggregate(
        numbered_df, ["team"], order, "least", col("id"), ordering.MINIMUM
    ).collect()
    for team in {team for team, _, _ in scores}:
        rows = sorted(
            (row for row in result if row.team == team),
            key=lambda row: (descending_nulls_last_key(row.score), row.id),
        )
        assert [row.place for row in rows] == list(range(1, len(rows) + 1))
        assert [row.least for row in rows] == [
            min((r.id for r in rows[:n]), default=None) for n in range(len(rows))
        ]
    assert len(result) == len(scores)


def test_top_k_is_unchanged_above_window_group_limit_threshold(spark, setting, scores):
    def collect_top_k():
        return collect_records(
            ordering.top_k(
                make_scores_df(spark, scores), ["team"], [descending("id")], 5, "place"
            )
        )

    pushdown_result = collect_top_k()
    setting("spark.sql.optimizer.windowGroupLimitThreshold", 2)
    assert_same_rows(collect_top_k(), pushdown_result)
    assert len(pushdown_result) == 21


def test_exact_median(spark, any_size):
    rng = random.Random(2)
    groups = {
        "one": [4.0],
        "two": [1.0, 2.0],
        "tied": [1.0] * 50 + [3.0] * 50,
        "even": [rng.paretovariate(1) for _ in range(30_000)],
        "odd": [float(rng.randrange(-9, 9)) for _ in range(2_001)],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ] + [("none", None)]
    medians_df = exact_median(
        literal_dataframe(spark, rows, "name string, price double"), "name", "price"
    )
    assert dict(medians_df.collect()) == {
        name: statistics.median(values) for name, values in groups.items()
    }


def test_bootstrap_matches_standard_error_regardless_of_partitioning(spark):
    values = np.concatenate(
        [np.random.default_rng(3).lognormal(size=9_000), np.full(4_000, 2.0)]
    )
    df = literal_dataframe(
        spark, [(1, float(value)) for value in values], "season int, price double"
    )
    first, second = (
        sorted(bootstrap_means(df.repartition(n), "season", "price", 400).collect())
        for n in (1, 5)
    )
    assert first == second
    assert np.std([row.mean for row in first]) == pytest.approx(
        values.std() / len(values) ** 0.5, rel=0.15
    )


def test_huber_regression_converges_despite_outliers(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(2, 2, 300).round(1)
    groups = {
        "tidy": (x, 5 + 3 * x),
        "wild": (
            x,
            (5 + 3 * x + rng.normal(0, 2, 300))
            * np.where(rng.random(300) < 0.2, 100, 1),
        ),
        "all outliers": (x, rng.normal(0, 1e4, 300)),
        "two columns": (np.tile([0.0, 1.0], 20), rng.normal(0, 500, 40)),
    }
    rows = [
        (name, float(a), float(b))
        for name, points in groups.items()
        for a, b in zip(*points)
    ]
    fits = fit_huber_regression(
        literal_dataframe(spark, rows, "name string, a double, b double"),
        "name",
        "a",
        "b",
        3.0,
    ).collect()
    assert len(fits) == len(groups)
    for name, intercept, slope in fits:
        assert huber_gradient(*groups[name], intercept, slope, 3.0) == pytest.approx(
            [0, 0], abs=1e-7
        )


def test_connected_components_on_long_chains_and_large_stars(spark):
    rng = random.Random(5)
    chain = rng.sample(range(1000), 1000)
    star = [(1500, leaf) for leaf in range(1001, 2000)]
    sparse = [
        (rng.randrange(2000, 2600), rng.randrange(2000, 2600)) for _ in range(400)
    ]
    sorted_chain = [(node, node + 1) for node in range(3000, 3300)]
    edges = [
        *zip(chain, chain[1:]),
        *star,
        *sparse,
        *sorted_chain,
        (9000, 9000),
        *star[:5],
    ]
    result = graphs.connected_components(
        literal_dataframe(spark, edges, "a int, b int")
    ).collect()
    assert sorted(result) == sorted(
        (node, root)
        for node, root in reference_connected_components(edges).items()
        if node != root
    )


def test_pagerank_with_dangling_and_isolated_nodes(spark):
    nodes = ["a", "b", "c", "hub", "loner"]
    edge_weights = {
        ("a", "b"): 3,
        ("a", "c"): 1,
        ("b", "a"): 1,
        ("b", "c"): 1,
        ("c", "a"): 2,
        ("c", "hub"): 1,
    }
    scores_df = graphs.pagerank(
        literal_dataframe(spark, [(node,) for node in nodes], "node string"),
        literal_dataframe(
            spark,
            [(*edge, weight) for edge, weight in edge_weights.items()],
            "source string, target string, weight long",
        ),
    )
    assert dict(scores_df.collect()) == pytest.approx(
        reference_pagerank(nodes, edge_weights), rel=1e-7
    )


def test_pagerank_with_high_degree_node_and_slow_mixing_cycle(spark, setting):
    setting(ROWS_PER_TASK_KEY, 20)
    nodes = list(range(90))
    edge_weights = {(0, leaf): leaf for leaf in range(1, 86)} | {
        (leaf, 0): 1 for leaf in range(1, 60)
    }
    edge_weights |= {(node, node + 1): 1 for node in range(85, 89)} | {(89, 85): 1}
    edges_df = literal_dataframe(
        spark,
        [(*edge, weight) for edge, weight in edge_weights.items()],
        "source int, target int, weight int",
    )
    scores_df = graphs.pagerank(
        literal_dataframe(spark, [(node,) for node in nodes], "node int"), edges_df
    )
    assert dict(scores_df.collect()) == pytest.approx(
        reference_pagerank(nodes, edge_weights), rel=1e-7
    )


def test_nearest_neighbours_with_varied_group_sizes_and_duplicate_points(spark):
    rng = np.random.default_rng(6)
    groups = {
        1: rng.normal(size=(1, 4)),
        2: rng.normal(size=(3, 4)),
        3: rng.normal(size=(1500, 4)),
    }
    groups[3][:500] = 0.25
    rows = [
        (name, len(points), id, point.tolist())
        for name, points in groups.items()
        for id, point in enumerate(points)
    ]
    df = literal_dataframe(
        spark, rows, "group int, group_size long, id long, vector array<double>"
    )
    result = nearest_neighbours(df, 5, block_size=64).collect()

    assert (
        len({(row.group, row.id, row.neighbour) for row in result})
        == len(result)
        == 3 * 2 + 1500 * 5
    )
    distances = {
        name: np.linalg.norm(points[:, None] - points, axis=2)
        for name, points in groups.items()
    }
    assert all(row.id != row.neighbour for row in result)
    assert [row.distance for row in result] == pytest.approx(
        [distances[r.group][r.id, r.neighbour] for r in result]
    )
    kth_distances = np.sort(distances[3], axis=1)[:, 5]
    assert (
        np.mean(
            [
                row.distance <= kth_distances[row.id] + 1e-12
                for row in result
                if row.group == 3
            ]
        )
        > 0.9
    )


def test_k_means_recovers_known_clusters_regardless_of_partitioning(spark):
    rng = np.random.default_rng(7)
    rows = [
        (id, *map(float, rng.normal([id % 3 * 10, -(id % 3)], 0.5)))
        for id in range(3000)
    ]
    points_df = literal_dataframe(spark, rows, "id int, x double, y double")
    first, second = (
        k_means(points_df.repartition(num_partitions), ["x", "y"], 3)
        for num_partitions in (1, 6)
    )
    assert_same_rows(first.points, collect_records(second.points))
    assert len({(row.id % 3, row.cluster) for row in first.points.collect()}) == 3
    assert [row.size for row in first.clusters.collect()] == [1000] * 3


def test_k_means_with_fewer_distinct_points_than_clusters(spark):
    points_df = literal_dataframe(
        spark, [(1, 0.1), (2, 0.1), (3, 0.7)], "id int, x double"
    )
    result = k_means(points_df, ["x"], 6).points.collect()
    assert len({row.cluster for row in result}) == 2
    assert [row.distance for row in result] == pytest.approx([0, 0, 0])


def test_k_means_finds_singleton_clusters_among_many_duplicates(spark):
    points_df = spark.range(300_000).selectExpr(
        "id", "double(if(id < 5, id + 1, 0)) as x"
    )
    assert sorted(
        row.size for row in k_means(points_df, ["x"], 6).clusters.collect()
    ) == [1] * 5 + [299_995]


def test_nearest_neighbours_has_high_recall_across_many_blocks(spark):
    points = np.random.default_rng(8).normal(size=(20_000, 8))
    rows = [(1, len(points), id, point) for id, point in enumerate(points.tolist())]
    df = literal_dataframe(
        spark, rows, "group int, group_size long, id long, vector array<double>"
    )
    result = nearest_neighbours(df, 5).filter("id < 200").collect()
    kth_distances = [
        np.sort(np.linalg.norm(points - point, axis=1))[5] for point in points[:200]
    ]
    assert (
        len(result) == 1000
        and np.mean([row.distance <= kth_distances[row.id] + 1e-12 for row in result])
        > 0.9
    )
