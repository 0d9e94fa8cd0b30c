"""Tests for the ML models, including holdout-season evaluation and data leakage checks."""

import statistics

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.support.league import bat, pay
from tests.support.tables import (
    assert_same_rows,
    collect_records,
    read_table_rows,
    run_spec_query,
    write_tables,
)
from winledger.domain import ARBITRATION
from winledger.learning import projections, queries, risk, salaries, similarity
from winledger.learning.linear import LinearModel
from winledger.sources.store import Store
from winledger.warehouse import Warehouse


@pytest.fixture
def models(spark, tmp_path):
    return Store(spark, str(tmp_path / "models"))


def perturb_rows_from_2025(df, **replacements):
    is_holdout = col("season") >= 2025
    perturbed_columns = {
        name: when(is_holdout, value).otherwise(col(name))
        for name, value in replacements.items()
    }
    return df.withColumns(perturbed_columns)


def compute_mean_vectors(rows, features):
    vectors = {}
    for row in rows:
        vectors.setdefault((row["idfg"], row["season"]), []).append(
            [row[name] or 0 for name in features]
        )
    return {key: np.mean(values, axis=0) for key, values in vectors.items()}


def test_salary_model_beats_median_by_status_baseline(spark, sample, models):
    paid_rows = [
        row for row in run_spec_query("player_seasons", sample) if row["salary"] > 0
    ]
    medians = {
        status: statistics.median(
            r["salary"]
            for r in paid_rows
            if r["season"] < 2025 and r["contract_status"] == status
        )
        for status in {row["contract_status"] for row in paid_rows}
    }
    holdout = [row for row in paid_rows if row["season"] == 2025]
    baseline = np.mean(
        [
            abs(np.log(medians[row["contract_status"]] / row["salary"]))
            for row in holdout
        ]
    )

    result = queries.salary_model(spark, sample, str(models.location)).collect()
    error = np.mean([abs(np.log(row.predicted_salary / row.salary)) for row in result])
    assert sorted(row[:2] for row in result) == sorted(
        (row["player_id"], row["salary"]) for row in holdout
    )
    assert error < 0.9 * baseline
    assert models.read("salary_model_report").first() == pytest.approx(
        (len(result), error, baseline), rel=0.01
    )


def test_salary_model_has_no_holdout_leakage_and_scores_from_saved_model(
    spark, small_sample, models
):
    seasons_df = Warehouse(spark, small_sample)["player_seasons"]
    perturbed_df = perturb_rows_from_2025(
        seasons_df,
        salary=col("salary") * 3,
        total_war=9.0,
        pa=1,
        qualified=False,
        teams=5,
    )
    predictions_df = salaries.salary_model(perturbed_df, 2025, models).drop("salary")
    examples_df = salaries.build_salary_examples(seasons_df).filter("season = 2025")
    scored_df = salaries.predict_salaries(
        LinearModel.load(models, salaries.MODEL), examples_df
    )
    assert_same_rows(
        scored_df.select(predictions_df.columns), collect_records(predictions_df)
    )
    assert_same_rows(
        salaries.salary_model(seasons_df, 2025, models).drop("salary"),
        collect_records(predictions_df),
    )


def test_war_projection_beats_both_baselines(spark, sample, models):
    war_components = {}
    for kind in ("batting", "pitching"):
        for row in read_table_rows(sample, kind):
            war_by_kind = war_components.setdefault((row["idfg"], row["season"]), {})
            if row["war"] is not None:
                war_by_kind[kind] = max(row["war"], war_by_kind.get(kind, row["war"]))
    war = {
        key: round(sum(war_by_kind.values()), 6)
        for key, war_by_kind in war_components.items()
    }

    result = queries.war_projection(spark, sample, str(models.location)).collect()
    expected = [
        (id, war[id, 2024], war.get((id, 2025))) for id, season in war if season == 2024
    ]
    assert sorted(row[:3] for row in result) == sorted(expected)
    previous, actual, projected = np.array(
        [row[1:] for row in result if row.actual_war is not None]
    ).T
    forecasts = (projected, previous, np.mean([row.last_war for row in result]))
    rmse, *baselines = (
        np.sqrt(np.mean((forecast - actual) ** 2)) for forecast in forecasts
    )
    assert rmse < 0.95 * min(baselines)
    assert models.read("war_projection_model_report").first() == pytest.approx(
        (len(actual), rmse, *baselines)
    )


def test_war_projection_has_no_holdout_leakage_and_scores_from_saved_model(
    spark, small_sample, models
):
    stats_dfs = list(
        Warehouse(spark, small_sample).tables(["batting", "pitching"]).values()
    )
    training_dfs = (df.filter("season < 2025") for df in stats_dfs)
    predictions_df = projections.war_projection(*training_dfs, 2025, models).drop(
        "actual_war"
    )
    examples_df = projections.build_projection_examples(*stats_dfs).filter(
        "season = 2024"
    )
    scored_df = projections.project_war(
        LinearModel.load(models, projections.MODEL), examples_df
    )
    assert_same_rows(
        scored_df.select("idfg", "projected_war"),
        collect_records(predictions_df.drop("last_war")),
    )
    assert_same_rows(
        projections.war_projection(*stats_dfs, 2025, models).drop("actual_war"),
        collect_records(predictions_df),
    )


def test_qualification_risk_meets_auc_and_calibration_thresholds(spark, sample, models):
    result = queries.qualification_risk(spark, sample, str(models.location)).collect()
    holdout = [
        row for row in run_spec_query("player_seasons", sample) if row["season"] == 2025
    ]
    expected = [
        (row["player_id"], row["salary"], not row["qualified"]) for row in holdout
    ]
    assert sorted(row[:3] for row in result) == sorted(expected)
    assert all(
        0 <= row.risk <= 1 and row.salary_at_risk == row.risk * row.salary
        for row in result
    )
    risks = np.array([row.risk for row in result])
    missed = np.array([row.missed for row in result])
    auc = (np.sign(risks[missed][:, None] - risks[~missed]).mean() + 1) / 2
    assert auc >= 0.58
    assert abs(risks.mean() - missed.mean()) <= 0.07
    report = models.read("qualification_risk_model_report").first()
    assert report == pytest.approx(
        (len(result), auc, risks.mean(), missed.mean()), abs=1e-3
    )


def test_qualification_risk_has_no_holdout_leakage_and_scores_from_saved_model(
    spark, small_sample, models
):
    seasons_df = Warehouse(spark, small_sample)["player_seasons"]
    perturbed_df = perturb_rows_from_2025(
        seasons_df,
        contract_status="Other",
        total_war=9.0,
        pa=1,
        ip=1.0,
        qualified=False,
    )
    predictions_df = risk.qualification_risk(perturbed_df, 2025, models).drop("missed")
    examples_df = risk.build_risk_examples(seasons_df).filter("season = 2025")
    scored_df = risk.predict_risks(LinearModel.load(models, risk.MODEL), examples_df)
    assert_same_rows(
        scored_df.select(predictions_df.columns), collect_records(predictions_df)
    )
    assert_same_rows(
        risk.qualification_risk(seasons_df, 2025, models).drop("missed"),
        collect_records(predictions_df),
    )


@pytest.mark.parametrize(
    "name", ["salary_model", "war_projection", "qualification_risk"]
)
@pytest.mark.parametrize(
    "seasons", [(2025,), (2024, 2025), (2023, 2024, 2025)], ids=str
)
def test_models_handle_minimal_training_data(spark, tmp_path, name, seasons):
    payroll = [pay("1", 1e6, season=season) for season in seasons]
    batting = [bat(1, 0.0, season=season - 1) for season in seasons]
    location = write_tables(tmp_path, payroll_players=payroll, batting=batting)
    (row,) = getattr(queries, name)(spark, location).collect()
    assert np.isfinite(row[-1])


@pytest.mark.parametrize(
    "name", ["salary_model", "war_projection", "qualification_risk"]
)
def test_saved_model_scores_without_retraining(
    spark, small_sample, tmp_path, monkeypatch, name
):
    query = getattr(queries, name)
    expected = collect_records(query(spark, small_sample, str(tmp_path)))
    monkeypatch.delattr(LinearModel, "fit")
    assert_same_rows(query(spark, small_sample, str(tmp_path), retrain=False), expected)


def test_comparable_batters_are_nearest_neighbours_on_standardized_features(
    spark, sample
):
    features = similarity.BATTER_FEATURES
    eligible_rows = [
        row
        for row in read_table_rows(sample, "batting")
        if None not in map(row.get, features) and row["pa"] >= 100
    ]
    vectors = compute_mean_vectors(eligible_rows, features)
    seasons = {season for _, season in vectors}
    by_season = {
        season: np.array(
            [vector for key, vector in vectors.items() if key[1] == season]
        )
        for season in seasons
    }
    stddevs = {season: values.std(axis=0) for season, values in by_season.items()}

    result = sorted(queries.comparable_batters(spark, sample).collect())
    assert [row[:3] for row in result] == [
        (*key, position) for key in sorted(vectors) for position in range(1, 6)
    ]
    hits = 0
    for idfg, season, _, neighbour_id, distance in result:
        query_vector = vectors[idfg, season]
        assert neighbour_id != idfg
        assert distance == pytest.approx(
            np.linalg.norm(
                (vectors[neighbour_id, season] - query_vector) / stddevs[season]
            )
        )
        hits += (
            distance
            <= np.sort(
                np.linalg.norm(
                    (by_season[season] - query_vector) / stddevs[season], axis=1
                )
            )[5]
            + 1e-9
        )
    assert hits >= 0.85 * len(result)


def test_pitcher_archetypes_have_low_inertia_and_persist_centroids(
    spark, sample, models
):
    eligible_rows = [
        row
        for row in read_table_rows(sample, "pitching")
        if (row["ip"] or 0) >= 30 and row["fb_pct_pitch"] is not None
    ]
    vectors = compute_mean_vectors(eligible_rows, similarity.PITCH_MIX_FEATURES)
    result = queries.pitcher_archetypes(spark, sample, str(models.location)).collect()
    assert sorted(row[:2] for row in result) == sorted(vectors)

    pitch_mixes = np.array([vectors[row[:2]] for row in result])
    labels = np.array([row.archetype for row in result])
    centroids = np.array(
        [pitch_mixes[labels == label].mean(axis=0) for label in range(6)]
    )
    distances = np.linalg.norm(pitch_mixes[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(labels)), labels]
    assert [row.distance for row in result] == pytest.approx(
        assigned_distances, abs=1e-9
    )
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.98
    assert (assigned_distances**2).sum() <= 0.25 * (
        (pitch_mixes - pitch_mixes.mean(axis=0)) ** 2
    ).sum()
    stored_archetypes = np.array(
        sorted(models.read(similarity.ARCHETYPES_TABLE).collect())
    )
    assert stored_archetypes == pytest.approx(
        np.column_stack([range(6), np.bincount(labels), centroids]), abs=1e-9
    )


def test_contract_surplus_with_constant_war_and_known_inflation(spark, tmp_path):
    def price_per_war(season):
        return 4e6 * 1.1 ** (season - 2025)

    seasons = range(2021, 2026)
    future_salaries = '{"2026": 5e6, "2027": 6e6, "2028": "FREE AGENT"}'
    payroll = [
        pay(str(id), 2 * price_per_war(season), season=season)
        for id in range(1, 9)
        for season in seasons
    ]
    payroll += [pay("1", 1.0, season=2025, future_salaries=future_salaries)] * 2
    payroll += [
        pay("2", 1.0, season=2024, future_salaries=future_salaries),
        pay(
            "3",
            1.0,
            season=2025,
            future_salaries=future_salaries,
            contract_status=ARBITRATION,
        ),
        pay("99", None, season=2025, future_salaries=future_salaries),
        pay("1", 9e6, season=2026, future_salaries='{"2027": 1}'),
    ]
    batting = [
        bat(id, 2.0, 600, season, age=season - 2000 + id)
        for id in range(1, 9)
        for season in seasons
    ]
    result_df = queries.remaining_contract_surplus(
        spark, write_tables(tmp_path, payroll_players=payroll, batting=batting)
    )
    market_value = 2 * (price_per_war(2026) + price_per_war(2027))
    columns = [
        "years_left",
        "last_year",
        "remaining_salary",
        "projected_war",
        "market_value",
        "surplus",
    ]
    assert {
        row[0]: row[1:] for row in result_df.select("player_id", *columns).collect()
    } == {
        "1": pytest.approx((2, 2027, 11e6, 4, market_value, market_value - 11e6)),
        "99": (2, 2027, 11e6, 0, 0, -11e6),
    }


def test_contract_surplus_projected_war_beats_mean_baseline_in_backtest(spark, sample):
    player_seasons = run_spec_query("player_seasons", sample)
    war_by_player = {
        row["player_id"]: row["total_war"]
        for row in player_seasons
        if row["season"] == 2025
    }
    contracts = (
        queries.remaining_contract_surplus(spark, sample, as_of=2024)
        .filter("last_year = 2025")
        .collect()
    )
    outcomes = [
        (row.projected_war, war_by_player[row.player_id])
        for row in contracts
        if row.player_id in war_by_player
    ]
    projected, actual = np.array(outcomes).T
    assert np.sqrt(np.mean((projected - actual) ** 2)) < actual.std()
