"""Tests for analytics that cannot be expressed in SQL, checked against brute-force reference implementations."""

import bisect
import collections
import itertools
import math
import random

import numpy as np
import pytest

from tests.support.league import bat, pay
from tests.support.models import (
    reference_connected_components,
    huber_gradient,
    reference_pagerank,
)
from tests.support.stages import stages_run
from tests.support.tables import (
    make_dataframe,
    read_table_rows,
    run_spec_query,
    write_tables,
)
from winledger.analytics import queries
from winledger.analytics.contracts import contract_clauses
from winledger.analytics.best_roster import best_roster_under_budget
from winledger.domain import ARBITRATION, GUARANTEED
from winledger.operators.frames import literal_dataframe


@pytest.fixture(params=["sample", "awkward"])
def location(request):
    return request.getfixturevalue(request.param)


def grouped(rows, key):
    groups = collections.defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def normalize_player_name(name):
    return " ".join(filter(None, name.lower().split(" ")))


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, location):
    groups = grouped(
        run_spec_query("dollars_per_war", location),
        lambda row: (row["season"], row["contract_status"]),
    )
    expected = {
        (*key, measure): values
        for key, rows in groups.items()
        for measure in ("salary", "dollars_per_war")
        if (values := sorted(row[measure] for row in rows if row[measure] is not None))
    }
    result = queries.approx_cost_quantiles(spark, location).collect()
    assert len(result) == 6 * len(expected)
    for row in result:
        values = expected[row[:3]]
        target_rank = len(values) * row.percentile / 100
        tolerance = 0.002 * len(values) + 1
        assert row.value_count == len(values) and row.estimate in values
        min_rank = bisect.bisect_left(values, row.estimate) + 1
        max_rank = bisect.bisect(values, row.estimate)
        assert min_rank - tolerance <= target_rank <= max_rank + tolerance


def test_approx_distinct_players_is_close_to_exact_count(spark, location):
    league_by_team = {
        team["team_name"]: team["league"]
        for team in read_table_rows(location, "dim_teams")
    }
    ids_by_group = collections.defaultdict(list)
    for row in run_spec_query("stg_payroll_players", location):
        group_names = (
            row["team"],
            league_by_team.get(row["team"], "unknown"),
            str(row["season"]),
            "all",
        )
        for group in zip(
            ("team", "league", "season", "all"), group_names if row["player_id"] else ()
        ):
            ids_by_group[group].append(row["player_id"])
    result = queries.approx_distinct_players(spark, location).collect()
    assert {row[:2]: row.row_count for row in result} == {
        group: len(ids) for group, ids in ids_by_group.items()
    }
    for row in result:
        assert row.players == pytest.approx(
            len(set(ids_by_group[row[:2]])), rel=0.05, abs=2
        )


def test_market_rate_interval_matches_standard_error(spark, sample):
    priced_rows = [
        row for row in run_spec_query("dollars_per_war", sample) if row["total_war"] > 0
    ]
    by_season = grouped(priced_rows, lambda row: row["season"])
    prices = {
        season: [row["dollars_per_war"] for row in rows]
        for season, rows in by_season.items()
    }
    result = queries.market_rate_interval(spark, sample).collect()
    assert {row.season: row.priced_rows for row in result} == {
        s: len(p) for s, p in prices.items() if len(p) >= 30
    }
    for row in result:
        std_error = np.std(prices[row.season]) / math.sqrt(row.priced_rows)
        assert row.market_rate == pytest.approx(np.mean(prices[row.season]))
        assert row.std_error == pytest.approx(std_error, rel=0.25)
        assert 0.5 < (row.market_rate - row.lower_rate) / std_error < 4
        assert 0.5 < (row.upper_rate - row.market_rate) / std_error < 4


def test_robust_market_line_minimizes_huber_loss(spark, sample):
    player_seasons = run_spec_query("player_seasons", sample)
    eligible_rows = [
        row
        for row in player_seasons
        if row["qualified"]
        and row["contract_status"] == GUARANTEED
        and row["salary"] > 0
    ]
    contracts = {
        season: rows
        for season, rows in grouped(eligible_rows, lambda row: row["season"]).items()
        if len(rows) >= 30
    }
    fits = queries.robust_market_line(spark, sample).collect()
    assert {fit.season: fit.players for fit in fits} == {
        season: len(rows) for season, rows in contracts.items()
    }
    for season, _, intercept, slope in fits:
        war, salaries = np.array(
            [(row["total_war"], row["salary"]) for row in contracts[season]]
        ).T
        assert huber_gradient(war, salaries, intercept, slope, 3e6) == pytest.approx(
            [0, 0], abs=1e-9
        )


def test_talent_flow_rank_matches_reference_pagerank(spark, location):
    teams = {
        (row["player_id"], row["season"]): row["main_team"]
        for row in run_spec_query("player_seasons", location)
    }
    transitions = (
        (team, teams.get((player, season + 1), team))
        for (player, season), team in teams.items()
    )
    move_counts = collections.Counter(
        edge for edge in transitions if edge[0] != edge[1]
    )
    result = queries.talent_flow_rank(spark, location).collect()
    expected = reference_pagerank(sorted({*teams.values()}), move_counts)
    assert {row.team: row.score for row in result} == pytest.approx(expected, rel=1e-7)
    for row in result:
        assert row.moves_in == sum(
            count for (_, dst), count in move_counts.items() if dst == row.team
        )
        assert row.moves_out == sum(
            count for (src, _), count in move_counts.items() if src == row.team
        )


def test_team_pay_premium_matches_closed_form_ridge_regression(spark, location):
    eligible_rows = [
        row
        for row in run_spec_query("player_seasons", location)
        if row["salary"] > 0
        and row["teams"] == 1
        and row["contract_status"] in (GUARANTEED, ARBITRATION)
    ]
    markets = grouped(
        eligible_rows, lambda row: (row["season"], row["contract_status"])
    )
    mean_log_salary = {
        market: np.mean([math.log(row["salary"]) for row in rows])
        for market, rows in markets.items()
    }
    residuals = [
        math.log(row["salary"]) - mean_log_salary[row["season"], row["contract_status"]]
        for row in eligible_rows
    ]
    teams, team_indices = np.unique(
        [row["main_team"] for row in eligible_rows], return_inverse=True
    )
    players, player_indices = np.unique(
        [row["player_id"] for row in eligible_rows], return_inverse=True
    )
    design = np.hstack(
        [np.eye(len(teams))[team_indices], np.eye(len(players))[player_indices]]
    )
    effects = np.linalg.solve(
        design.T @ design + np.diag([5] * len(teams) + [1] * len(players)),
        design.T @ residuals,
    )

    result = queries.team_pay_premium(spark, location).collect()
    assert {row.team: row.premium for row in result} == pytest.approx(
        dict(zip(teams, np.exp(effects))), rel=1e-7
    )
    assert {row.team: row.observations for row in result} == collections.Counter(
        row["main_team"] for row in eligible_rows
    )


def test_best_roster_is_close_to_brute_force_optimum(spark):
    rng = random.Random(9)
    roster_size = 4
    budget = 100.0
    candidates = {
        season: [
            (float(salary), round(salary * rng.uniform(0.8, 1.2) / 10, 3))
            for salary in rng.choices(range(1, 120), k=22)
        ]
        for season in range(20)
    }
    candidates[20] = [(101.0, 9.0), (5.0, -1.0), (0.0, 3.0)]
    candidates[21] = [(25.0, 1.0)] * 12 + [(100.0, 3.9), (1.0, 1e-6)]
    rows = [
        (season, str(player_id), *candidate, True)
        for season in candidates
        for player_id, candidate in enumerate(candidates[season])
    ]
    schema = "season int, player_id string, salary double, total_war double, qualified boolean"
    result = best_roster_under_budget(
        literal_dataframe(spark, rows, schema), roster_size, budget
    ).collect()
    rosters = grouped(result, lambda row: row.season)

    assert rosters.keys() == candidates.keys() - {20}
    for season, roster in rosters.items():
        subsets = (
            subset
            for n in range(roster_size)
            for subset in itertools.combinations(candidates[season], n + 1)
        )
        subset_totals = (np.sum(subset, axis=0) for subset in subsets)
        assert len({row.player_id for row in roster}) == len(roster) <= roster_size
        assert sum(row.salary for row in roster) <= budget
        assert sum(row.total_war for row in roster) >= 0.985 * max(
            war for cost, war in subset_totals if cost <= budget
        )


def test_best_roster_is_close_to_knapsack_optimum_for_full_league(spark, sample):
    player_seasons = run_spec_query("player_seasons", sample)
    candidates = [
        row
        for row in player_seasons
        if row["qualified"] and min(row["salary"], row["total_war"]) > 0
    ]
    rosters = grouped(
        queries.best_roster_under_budget(spark, sample).collect(),
        lambda row: row.season,
    )
    for season, players in grouped(candidates, lambda row: row["season"]).items():
        min_cost = np.full((27, 4000), np.inf)
        min_cost[0, 0] = 0
        for player in players:
            war_tenths = round(10 * player["total_war"])
            min_cost[1:, war_tenths:] = np.minimum(
                min_cost[1:, war_tenths:],
                min_cost[:-1, :-war_tenths] + player["salary"],
            )
        max_war = np.flatnonzero(min_cost.min(axis=0) <= 50e6)[-1] / 10
        assert (
            len(rosters[season]) <= 26
            and sum(row.salary for row in rosters[season]) <= 50e6
        )
        assert sum(row.total_war for row in rosters[season]) >= 0.985 * max_war


def bounded_edit_distance(a, b):
    """Return the edit distance if it is 0 or 1, otherwise None."""
    if a == b:
        return 0
    first_diff = next(
        index
        for index, pair in enumerate(itertools.zip_longest(a, b))
        if pair[0] != pair[1]
    )
    return (
        1
        if a[first_diff + 1 :] in (b[first_diff + 1 :], b[first_diff:])
        or a[first_diff:] == b[first_diff + 1 :]
        else None
    )


def assert_id_matches_correct(spark, location):
    stats = read_table_rows(location, "batting") + read_table_rows(location, "pitching")
    players_by_season = grouped(
        [
            (row["season"], normalize_player_name(row["name"] or ""), row["idfg"])
            for row in stats
        ],
        lambda row: row[0],
    )
    expected = {}
    for row in run_spec_query("stg_payroll_players", location):
        if row["player_id"] is None:
            name = normalize_player_name(row["player_name"])
            candidates = [
                (bounded_edit_distance(name, stats_name), idfg)
                for _, stats_name, idfg in players_by_season[row["season"]]
                if name and stats_name
            ]
            min_distance = min(
                (distance for distance, _ in candidates if distance is not None),
                default=None,
            )
            ids = {
                idfg
                for distance, idfg in candidates
                if distance == min_distance and distance is not None
            }
            expected[row["player_name"], row["season"]] = (
                min_distance,
                len(ids),
                min(ids) if len(ids) == 1 else None,
            )
    matches = queries.missing_id_matches(spark, location).collect()
    assert sorted((row[:2], row[2:]) for row in matches) == sorted(expected.items())


def test_id_matches_equal_brute_force_name_comparison(spark, location):
    assert_id_matches_correct(spark, location)


def test_id_matches_handle_many_short_similar_names(spark, tmp_path):
    rng = random.Random(10)
    names = ["".join(rng.choices("aAbé 𝄞", k=rng.randrange(7))) for _ in range(500)]
    payroll = [pay(None, 1.0, player=name) for name in names[:300]]
    batting = [
        bat(index % 150, 1.0, name=name) for index, name in enumerate(names[300:])
    ]
    assert_id_matches_correct(
        spark, write_tables(tmp_path, payroll_players=payroll, batting=batting)
    )


def test_id_matches_do_not_shuffle_variants_of_unrelated_names(
    spark, tmp_path, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    rng = random.Random(11)
    names = ["".join(rng.choices("abcdefghij", k=30)) for _ in range(2000)]
    payroll = [pay(None, 1.0, player=name[1:]) for name in names[:10]]
    batting = [bat(index, 1.0, name=name) for index, name in enumerate(names)]
    with stages_run(spark) as stages:
        assert_id_matches_correct(
            spark, write_tables(tmp_path, payroll_players=payroll, batting=batting)
        )
    assert 0 < sum(stage.shuffleWriteRecords() for stage in stages) < 4 * len(names)


def test_identity_clusters_match_reference_connected_components(spark, location):
    records = set()
    for row in read_table_rows(location, "payroll_players"):
        birth_year = (
            row["season"] - int(row["age"])
            if row["age"] is not None and 0 <= row["age"] <= 100
            else None
        )
        id_key = (row["player_id"] or "").strip(" ").lower().removesuffix(".0") or None
        records.add((id_key, normalize_player_name(row["player"]), birth_year))
    edges = []
    for index, (id_key, name, birth_year) in enumerate(records):
        nodes = [
            f"record {index}",
            id_key and f"id {id_key}",
            name and birth_year is not None and f"name {birth_year} {name}",
        ]
        edges += [(nodes[0], node) for node in nodes if node]
    roots = reference_connected_components(edges)
    cluster_sizes = collections.Counter(
        roots[f"record {index}"] for index in range(len(records))
    )
    expected = [
        (*record, root[3:] if root.startswith("id ") else None, cluster_sizes[root])
        for record, root in (
            (record, roots[f"record {index}"]) for index, record in enumerate(records)
        )
    ]
    result = queries.player_identity_clusters(spark, location).collect()
    assert collections.Counter(map(tuple, result)) == collections.Counter(expected)


def test_contract_clauses_parse_years_amounts_and_thresholds(spark):
    # These contract notes are synthetic test data.
    expected_by_note = {
        "2027 club option at $12.5M with a $500K buyout; may opt-out after 2025": [
            ("club_option", 2027, 12.5e6, None, None),
            ("buyout", 2027, 5e5, None, None),
            ("opt_out", 2025, None, None, None),
        ],
        "2026 Player Option at $2025K. Mutual option for 2027 ($1,000,000 buyout)": [
            ("player_option", 2026, 2.025e6, None, None),
            ("mutual_option", 2027, None, None, None),
            ("buyout", 2027, 1e6, None, None),
        ],
        "2028 vests at 550 plate appearances;; $3 million deferred until 2040": [
            ("vesting_option", 2028, None, 550, "plate appearances"),
            ("deferral", 2040, 3e6, None, None),
        ],
        "limited NO-TRADE list of 10 clubs\nfull no-trade clause": [
            ("limited_no_trade", None, None, 10, "clubs"),
            ("full_no_trade", None, None, None, None),
        ],
        "signing bonus of $750K, paid in halves; bonus of $50K for each 5 starts; housing paid by club": [
            ("signing_bonus", None, 7.5e5, None, None),
            ("performance_bonus", None, 5e4, 5, "starts"),
            ("other", None, None, None, None),
        ],
        "$20M club option for 2027, $22M player option for 2028": [
            ("club_option", 2027, 20e6, None, None),
            ("player_option", 2028, 22e6, None, None),
        ],
        "Opt-outs after 2025 and 2026": [
            ("opt_out", 2025, None, None, None),
            ("opt_out", 2026, None, None, None),
        ],
        "2027 and 2028 club options at $5M and $6M with a $1M buyout, and a full no-trade clause": [
            ("club_option", 2027, 5e6, None, None),
            ("club_option", 2028, 6e6, None, None),
            ("buyout", 2027, 1e6, None, None),
            ("buyout", 2028, 1e6, None, None),
            ("full_no_trade", None, None, None, None),
        ],
        "see side letter; " * 2000
        + "club option for 2030": [("other", None, None, None, None)] * 2000
        + [("club_option", 2030, None, None, None)],
    }
    rows = [
        pay(str(index), 1.0, info=note)
        for index, note in enumerate([*expected_by_note, " ", None])
    ]
    clauses_df = contract_clauses(
        make_dataframe(spark, "payroll_players", rows * 2)
    ).orderBy("player_id", "clause_no", "year")
    actual = clauses_df.select(
        "clause_type", "year", "amount", "threshold", "threshold_unit"
    ).collect()
    assert actual == [
        clause for expected in expected_by_note.values() for clause in expected
    ]
