"""Validate approximate aggregates against exact values, and forecasts against a held-out season."""

from collections import defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, when

from largada.models import forecasts, recommendations
from largada.plans.common_sql import ENRICHED_RACES, name_key_sql
from largada.schema import STORE_TABLES
from largada.sources.store import open_tables
from tests.comparing import (
    assert_has_rows,
    parametrize_queries,
    parametrize_datasets,
    collect_rows,
    run_sql,
)

RESULTS_SQL = f"""
WITH {ENRICHED_RACES}
SELECT result_id, race_year, city_id, state_code, distance, finish_s, {name_key_sql("athlete_name")} AS athlete,
    {name_key_sql("team")} AS team_key, CASE WHEN finish_s > 0 AND distance > 0 THEN finish_s / distance END AS pace,
    CASE WHEN regexp_full_match(category_name, '[MF][0-9]{{4}}') THEN category_name[1] ELSE 'open' END AS sex
FROM race_results LEFT JOIN described USING (race_id) LEFT JOIN modalities USING (modality_id)
    LEFT JOIN categories USING (category_id)
"""


def read_non_null_results(data_dir, *columns) -> pd.DataFrame:
    """Return the race results with no nulls in the given columns."""
    return (
        run_sql(data_dir, RESULTS_SQL)
        .to_pandas()
        .replace({"athlete": {"": None}})
        .dropna(subset=list(columns))
    )


def hold_out_latest(df):
    is_latest = df.race_year == df.race_year.max()
    return df[~is_latest], df[is_latest]


def to_indexed_pandas(df, *index_cols) -> pd.DataFrame:
    return (
        df.toArrow()
        .to_pandas()
        .set_index(list(index_cols), verify_integrity=True)
        .sort_index()
    )


@parametrize_queries("approx_distinct_athletes")
@parametrize_datasets("large", "awkward")
def test_distinct_athlete_counts_are_within_five_percent(answer, data_dir):
    results = read_non_null_results(data_dir, "athlete", "state_code", "race_year")
    groups = {(0, None, None): results}
    groups |= {(1, code, None): group for code, group in results.groupby("state_code")}
    groups |= {
        (2, *key): group for key, group in results.groupby(["state_code", "race_year"])
    }
    estimates = answer.collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        exact_count = groups[row[:3]].athlete.nunique()
        assert row.finishes == len(groups[row[:3]])
        assert abs(row.athletes - exact_count) <= max(2, 0.05 * exact_count)


@parametrize_queries("approx_pace_quantiles")
@parametrize_datasets("large", "awkward")
def test_pace_quantile_rank_error_is_within_one_percent(answer, data_dir):
    groups = (
        read_non_null_results(data_dir, "pace", "race_year")
        .groupby(["distance", "race_year", "sex"])
        .pace
    )
    estimates = to_indexed_pandas(answer, "distance", "race_year", "sex")
    assert estimates.finishes.to_dict() == groups.size().to_dict()
    for key, paces in groups:
        for percentile in (10, 50, 90):
            value = estimates.loc[key, f"pace_p{percentile}"]
            assert (
                100 * (paces < value).mean() <= percentile + 1
                and 100 * (paces <= value).mean() >= percentile - 1
            )


@parametrize_queries("approx_big_teams")
@parametrize_datasets("large", "awkward")
def test_finds_all_heavy_hitter_teams(answer, data_dir):
    exact = (
        read_non_null_results(data_dir, "team_key")
        .team_key.value_counts()
        .drop(["", "avulso"])
    )
    estimates = to_indexed_pandas(answer, "team_key").finishes
    share = exact / exact.sum()
    assert (
        set(exact[share >= 0.005].index)
        <= set(estimates.index)
        <= set(exact[share >= 0.004].index)
    )
    assert (estimates - exact[estimates.index]).abs().max() <= 0.001 * exact.sum()


@parametrize_queries("predict_finish_time")
@parametrize_datasets("large", "awkward")
def test_finish_time_forecast_beats_median_pace_baseline(answer, data_dir):
    train, holdout = hold_out_latest(
        read_non_null_results(data_dir, "pace", "race_year")
    )
    forecast = to_indexed_pandas(answer, "result_id")
    assert (
        forecast.finish_s.to_dict() == holdout.set_index("result_id").finish_s.to_dict()
    )
    assert np.isfinite(forecast.predicted_s).all() and (forecast.predicted_s > 0).all()
    if len(forecast) >= 1000:
        baseline_error = (
            (forecast.distance * train.pace.median() / forecast.finish_s - 1)
            .abs()
            .median()
        )
        assert (
            forecast.predicted_s / forecast.finish_s - 1
        ).abs().median() <= 0.5 * baseline_error


@parametrize_queries("predict_turnout")
@parametrize_datasets("large", "awkward")
def test_turnout_forecast_beats_median_baseline(answer, data_dir):
    statement = f"WITH {ENRICHED_RACES} FROM modalities JOIN described USING (race_id) WHERE race_year IS NOT NULL"
    train, holdout = hold_out_latest(run_sql(data_dir, statement).to_pandas())
    forecast = to_indexed_pandas(answer, "modality_id")
    assert set(forecast.index) == set(holdout.modality_id)
    assert (
        np.isfinite(forecast.predicted_finishers).all()
        and (forecast.predicted_finishers >= 0).all()
    )
    log_counts = np.log1p(forecast[forecast.finishers >= 0])
    if len(log_counts) >= 100:
        baseline_error = (
            (
                np.log1p(train.finishers[train.finishers >= 0].median())
                - log_counts.finishers
            )
            .abs()
            .mean()
        )
        assert (
            log_counts.predicted_finishers - log_counts.finishers
        ).abs().mean() <= 0.5 * baseline_error


@parametrize_queries("predict_athlete_return")
@parametrize_datasets("large", "awkward")
def test_athlete_return_forecast_meets_auc_threshold(answer, data_dir):
    train, holdout = hold_out_latest(
        read_non_null_results(data_dir, "athlete", "race_year")
    )
    forecast = to_indexed_pandas(answer, "athlete")
    assert forecast.earlier_finishes.to_dict() == train.athlete.value_counts().to_dict()
    assert (forecast.returned == forecast.index.isin(holdout.athlete)).all()
    assert forecast.probability.between(0, 1).all()
    num_positive = forecast.returned.sum()
    num_negative = (~forecast.returned).sum()
    if min(num_positive, num_negative) >= 500:
        rank_sum = forecast.probability.rank()[forecast.returned].sum()
        assert (rank_sum - num_positive * (num_positive + 1) / 2) / (
            num_positive * num_negative
        ) >= 0.8


@parametrize_queries("runner_segments")
@parametrize_datasets("large", "awkward")
def test_segments_have_low_within_cluster_variance(answer, data_dir):
    results = read_non_null_results(data_dir, "athlete", "pace")
    log_features = (
        np.log(results[["distance", "pace"]].astype(float))
        .groupby(results.athlete)
        .mean()
    )
    log_features.insert(0, "finishes", np.log(results.athlete.value_counts()))
    actual = to_indexed_pandas(answer, "athlete")
    assert list(actual.index) == list(log_features.index)
    np.testing.assert_allclose(
        actual[["finishes", "typical_km", "typical_pace_s"]], np.exp(log_features)
    )
    assert set(actual.segment) == set(range(6))
    if len(actual) >= 500:
        scaled = (log_features - log_features.mean()) / log_features.std(ddof=0)
        sq_dists = (
            (
                scaled.to_numpy()[:, None]
                - scaled.groupby(actual.segment).mean().to_numpy()
            )
            ** 2
        ).sum(axis=2)
        assert (sq_dists.argmin(axis=1) == actual.segment).mean() >= 0.97
        assert (
            sq_dists[np.arange(len(actual)), actual.segment].sum()
            <= 0.4 * (scaled.to_numpy() ** 2).sum()
        )


@parametrize_queries("recommend_cities")
@parametrize_datasets("large", "awkward")
def test_recommended_cities_are_unvisited_and_beat_popularity_baseline(
    answer, data_dir
):
    train, holdout = hold_out_latest(
        read_non_null_results(data_dir, "athlete", "race_year")
    )
    train_cities, holdout_cities = (
        df.groupby("athlete").city_id.agg(set).to_dict() for df in (train, holdout)
    )
    popular = list(
        train.groupby("city_id")
        .athlete.nunique()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    recs_by_athlete = defaultdict(dict)
    actual = to_indexed_pandas(answer, "athlete", "choice")
    for (athlete, rank), city in actual.city_id.items():
        recs_by_athlete[athlete][rank] = city
    assert set(recs_by_athlete) <= set(train_cities)

    hits = baseline_hits = possible_hits = 0
    for athlete, visited in train_cities.items():
        eligible = [city for city in popular if city not in visited]
        recs = recs_by_athlete[athlete]
        assert list(recs) == list(range(1, len(eligible[:5]) + 1))
        assert len(set(recs.values()) & set(eligible)) == len(recs)
        ground_truth = holdout_cities.get(athlete, set())
        hits += not ground_truth.isdisjoint(recs.values())
        baseline_hits += not ground_truth.isdisjoint(eligible[:5])
        possible_hits += not ground_truth.isdisjoint(eligible)
    if possible_hits >= 2000:
        assert hits >= 1.5 * baseline_hits


@pytest.mark.parametrize(
    ("model", "table", "changes", "outcomes"),
    [
        (
            forecasts.finish_time_forecast,
            "race_results",
            {
                "finish_s": "finish_s * 2",
                "overall_pos": "1",
                "pace_s": "1",
                "gap_s": "1",
            },
            ["finish_s"],
        ),
        (forecasts.turnout_forecast, "modalities", {"finishers": "500"}, ["finishers"]),
        (
            forecasts.return_forecast,
            "race_results",
            {"athlete_name": "'Ana Lima'"},
            ["returned"],
        ),
        (
            recommendations.city_recommendations,
            "race_results",
            {"athlete_name": "'Ana Lima'"},
            [],
        ),
    ],
    ids=["times", "turnout", "returns", "cities"],
)
def test_holdout_season_does_not_leak_into_forecast(
    spark, sample_dir, model, table, changes, outcomes
):
    tables = {name: open_tables(spark, sample_dir)[name] for name in STORE_TABLES}
    races = run_sql(sample_dir, f"WITH {ENRICHED_RACES} FROM described").to_pandas()
    is_holdout = col("race_id").isin(hold_out_latest(races)[1].race_id.tolist())
    altered_cols = {
        name: when(is_holdout, expr(value)).otherwise(col(name))
        for name, value in changes.items()
    }
    forecast = model(tables | {table: tables[table].withColumns(altered_cols)})
    assert_has_rows(forecast.drop(*outcomes), collect_rows(model(tables)))


@pytest.mark.parametrize(("first_year", "has_rows"), [(2023, True), (2024, False)])
def test_forecasts_handle_zero_or_one_training_season(
    spark, awkward_dir, first_year, has_rows
):
    tables = {name: open_tables(spark, awkward_dir)[name] for name in STORE_TABLES}
    tables["calendar_dates"] = tables["calendar_dates"].where(
        col("cal_date") >= date(first_year, 1, 1)
    )
    for model in (
        forecasts.finish_time_forecast,
        forecasts.turnout_forecast,
        forecasts.return_forecast,
    ):
        predictions = [row[-1] for row in model(tables).collect()]
        assert bool(predictions) == has_rows
        assert np.isfinite(predictions).all()
