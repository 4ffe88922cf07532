"""Season helpers for models that are trained on past years and evaluated on the latest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, lit


def get_latest_seasons(df: DataFrame, count: int = 1) -> list[int | None]:
    """Return the latest ``count`` distinct ``race_year`` values in descending order, padded with None."""
    years = [
        row.race_year
        for row in df.select("race_year")
        .distinct()
        .orderBy(desc("race_year"))
        .take(count)
    ]
    return years + [None] * (count - len(years))


def recency_weight(season: int | None, decay: float) -> Column:
    """Return 1 for the year before ``season``, multiplied by ``decay`` per earlier year and floored just above 0."""
    return greatest(F.pow(decay, lit(season) - col("race_year") - 1), lit(1e-9))
