"""Forecasts for the latest season, trained only on earlier seasons.

Finish times and turnout are modelled on a log scale as sums of group effects. Each effect is a weighted mean
shrunk toward a broader prior, with stronger shrinkage for groups with fewer observations. This needs only
aggregations and joins, and unseen groups fall back to the prior.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    expm1,
    expr,
    greatest,
    least,
    lit,
    log,
    log1p,
    regexp_replace,
    zeroifnull,
)

from largada.analytics.views import (
    get_results_with_pace,
    with_athlete,
    with_date,
    with_race,
)
from largada.functions.text import name_key, null_if_empty, slug_key
from largada.models.seasons import get_latest_seasons, recency_weight
from largada.operators.groups import build_lookup_table
from largada.sources.tables import Tables
from largada.sources.workspace import Workspace

logger = logging.getLogger(__name__)

# Log-pace residuals beyond this limit (about twice as slow or fast as the baseline) are clipped as timing errors.
MAX_PACE_RESIDUAL = 0.7
# Pseudo-counts: the number of observations at which a group's own data weighs as much as its prior. Athletes and series
# have high between-group and low within-group variance, so one observation dominates; courses and cities need more.
PRIOR_STRENGTH = {
    "athlete": 0.2,
    "category": 5,
    "course": 20,
    "length": 3,
    "city": 20,
    "series": 0.1,
    "offer": 0.3,
}


def finish_time_forecast(tables: Tables) -> DataFrame:
    """Predict the finish time (``predicted_s``) for each timed result in the latest season.

    Log pace is modelled as a linear function of log distance plus athlete and course effects.
    New or unnamed athletes fall back to their category's effect.
    """
    results = _with_series(get_results_with_pace(tables), tables).select(
        "result_id",
        "race_year",
        "series",
        "category_id",
        "distance",
        "finish_s",
        null_if_empty(name_key("athlete_name")).alias("athlete"),
    )
    results = Workspace(results.sparkSession, "times").keep(results)
    results = results.withColumns(
        {"log_pace": expr("ln(finish_s / distance)"), "log_km": log("distance")}
    )
    (season,) = get_latest_seasons(results)
    train_df = results.filter(col("race_year") < season)
    forecast_df = results.filter(col("race_year") == season)
    fit = train_df.selectExpr(
        "avg(log_pace) AS log_pace",
        "avg(log_km) AS log_km",
        "regr_slope(log_pace, log_km) AS slope",
    ).first()
    if fit.log_pace is None:
        return forecast_df.selectExpr(
            "result_id", "distance", "finish_s", "0D AS predicted_s"
        ).limit(0)

    baseline = fit.log_pace + (fit.slope or 0.0) * (col("log_km") - fit.log_km)
    residual = _clip(col("log_pace") - baseline, MAX_PACE_RESIDUAL)
    train_df = train_df.withColumns(
        {"residual": residual, "weight": recency_weight(season, 0.9)}
    )
    group_keys = {
        "category": ["category_id"],
        "course": ["series"],
        "athlete": ["athlete"],
    }
    athlete_effect = _smoothed_group_effect(
        "athlete", toward=_smoothed_group_effect("category")
    )
    log_pace = baseline + athlete_effect + _smoothed_group_effect("course")
    return _with_group_residuals(forecast_df, train_df, group_keys).select(
        "result_id",
        "distance",
        "finish_s",
        (exp(log_pace) * col("distance")).alias("predicted_s"),
    )


def turnout_forecast(tables: Tables) -> DataFrame:
    """Predict turnout (``predicted_finishers``) for each modality in the latest season.

    The baseline for the distance is adjusted by hierarchical effects for the city, the series and finally
    the (series, distance) pair, with recent editions weighted most heavily.
    """
    modalities = _with_series(tables["modalities"], tables)
    modalities = modalities.select(
        "modality_id", "race_year", "city_id", "series", "distance", "finishers"
    )
    modalities = Workspace(modalities.sparkSession, "turnout").keep(modalities)
    (season,) = get_latest_seasons(modalities)
    forecast_df = modalities.filter(col("race_year") == season)
    train_df = modalities.filter((col("race_year") < season) & (col("finishers") >= 0))
    (global_mean,) = train_df.agg(avg(log1p("finishers"))).first()
    if global_mean is None:
        return forecast_df.selectExpr(
            "modality_id", "finishers", "0D AS predicted_finishers"
        ).limit(0)

    train_df = train_df.withColumns(
        {
            "residual": log1p("finishers") - global_mean,
            "weight": recency_weight(season, 0.6),
        }
    )
    distance_keys = {"length": ["distance"]}
    distance_effect = _smoothed_group_effect("length")
    forecast_df = _with_group_residuals(forecast_df, train_df, distance_keys)
    residuals_df = _with_group_residuals(train_df, train_df, distance_keys).select(
        "city_id",
        "series",
        "distance",
        "weight",
        (col("residual") - distance_effect).alias("residual"),
    )

    group_keys = {
        "city": ["city_id"],
        "series": ["series"],
        "offer": ["series", "distance"],
    }
    event_effect = _smoothed_group_effect(
        "offer",
        toward=_smoothed_group_effect("series", toward=_smoothed_group_effect("city")),
    )
    predicted = greatest(expm1(global_mean + distance_effect + event_effect), lit(0.0))
    return _with_group_residuals(forecast_df, residuals_df, group_keys).select(
        "modality_id", "finishers", predicted.alias("predicted_finishers")
    )


def return_forecast(tables: Tables) -> DataFrame:
    """Predict each previously seen athlete's ``probability`` of racing in the latest season, with the actual outcome.

    A logistic regression is trained on the previous season's returns, using frequency and recency features as
    of the start of that season. It is fitted on distinct histories, weighted by athlete count. If the training
    data does not contain both classes, no model can be fitted and the odds fall back to finishes per idle year.
    """
    results = with_athlete(tables["race_results"]).transform(with_race, tables)
    workspace = Workspace(results.sparkSession, "returns")
    yearly_finishes = workspace.keep(
        results.groupBy("athlete", "race_year").agg(count("*").alias("finishes"))
    )
    season, prev_season = get_latest_seasons(yearly_finishes, 2)

    feature_cols = [
        "earlier_finishes",
        "last_year",
        "year_before",
        "active_years",
        "years_idle",
        "years_known",
    ]
    features = {name: log1p(name) for name in feature_cols}
    train_df = workspace.keep(
        _build_athlete_histories(yearly_finishes, prev_season)
        .groupBy(*feature_cols, "returned")
        .count()
    )
    if train_df.select("returned").distinct().count() == 2:
        labelled_df = train_df.withColumns(
            features | {"label": col("returned").cast("double")}
        )
        assembled_df = VectorAssembler(
            inputCols=feature_cols, outputCol="features"
        ).transform(labelled_df)
        model = LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-4).fit(
            assembled_df
        )
        terms = (
            float(weight) * feature
            for weight, feature in zip(model.coefficients, features.values())
        )
        log_odds = sum(terms, lit(model.intercept))
    else:
        logger.warning(
            "the season before shows no mix of returns and absences; using finishes per idle year as odds"
        )
        log_odds = log(col("earlier_finishes") / col("years_idle"))
    probability = 1 / (1 + exp(-log_odds))
    return _build_athlete_histories(yearly_finishes, season).select(
        "athlete", "earlier_finishes", "returned", probability.alias("probability")
    )


def _build_athlete_histories(
    yearly_finishes: DataFrame, season: int | None
) -> DataFrame:
    """Build each athlete's features as of the start of ``season``, with the ``returned`` label for that season."""
    return (
        yearly_finishes.withColumn("ago", lit(season).cast("int") - col("race_year"))
        .filter("ago >= 0")
        .groupBy("athlete")
        .agg(
            expr("sum(if(ago > 0, finishes, 0)) AS earlier_finishes"),
            expr("sum(if(ago = 1, finishes, 0)) AS last_year"),
            expr("sum(if(ago = 2, finishes, 0)) AS year_before"),
            expr("count_if(ago > 0) AS active_years"),
            expr("min(nullif(ago, 0)) AS years_idle"),
            expr("max(ago) AS years_known"),
            expr("bool_or(ago = 0) AS returned"),
        )
        .filter("earlier_finishes > 0")
    )


def _with_series(df: DataFrame, tables: Tables) -> DataFrame:
    """Join the race and its date, and derive ``series`` by stripping the slug's year and duplicate-listing suffix."""
    series = regexp_replace(slug_key("slug"), r"-[0-9]{4}(-[0-9]{1,2})?\z", "")
    return with_date(
        df.join(tables["races"].withColumn("series", series), "race_id"), tables
    )


def _clip(value: Column, limit: float) -> Column:
    return least(greatest(value, lit(-limit)), lit(limit))


def _with_group_residuals(
    df: DataFrame, train_df: DataFrame, group_keys: dict[str, Sequence[str]]
) -> DataFrame:
    """Left-join each named group's total ``weight`` and weighted ``residual`` sum, aggregated from ``train_df``."""
    for name, keys in group_keys.items():
        group_stats = build_lookup_table(
            train_df,
            keys,
            F.sum(col("weight") * col("residual")).alias(f"{name}_sum"),
            F.sum("weight").alias(f"{name}_weight"),
        )
        df = df.join(group_stats, list(keys), "left")
    return df


def _smoothed_group_effect(group: str, toward: Column | float = 0.0) -> Column:
    """Return the group's weighted mean residual, smoothed with pseudo-observations at the prior mean ``toward``."""
    prior_strength = PRIOR_STRENGTH[group]
    return (zeroifnull(f"{group}_sum") + toward * prior_strength) / (
        zeroifnull(f"{group}_weight") + prior_strength
    )
