"""Test reports against hand-computed results and data-independent invariants. All names are fictional."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import col

from largada.analytics.athletes import compute_record_progression
from largada.analytics.times import find_pace_and_gap_mismatches
from largada.models.matching import find_city_variants
from largada.models.ratings import estimate_course_difficulties
from largada.sources.store import open_tables
from tests.comparing import (
    assert_has_rows,
    parametrize_queries,
    parametrize_datasets,
    read_rows,
    collect_rows,
)
from tests.made_up import make_df


def create_dataframes(spark, **rows_by_table):
    return {name: make_df(spark, name, rows) for name, rows in rows_by_table.items()}


def test_course_records_exclude_implausible_times(spark):
    # Fields: race edition, modality, category, athlete name, finish time in seconds.
    finishes = [
        (1, 1, 1, "timing fault", 456),
        (1, 1, 1, "first holder", 1200),
        (1, 1, 2, "first woman", 1300),
        (2, 2, 1, "real record", 1100),
        (2, 2, 2, "slower woman", 1300),
        (3, 3, 1, "elite", 790),
        (3, 3, 1, "runner-up", 1500),
        (3, 4, 1, "no distance", 900),
    ]
    tables = create_dataframes(
        spark,
        categories=[(1, "M3039"), (2, "F3039")],
        calendar_dates=[(n, date(2020 + n, 5, 1)) for n in (1, 2, 3)],
        races=[(n, f"volta-202{n}", "", "", 1, n) for n in (1, 2, 3)],
        modalities=[(1, 1, 5), (2, 2, 5), (3, 3, 5), (4, 3, 0)],
        race_results=[
            (n, *ids, 1, None, name, None, None, time)
            for n, (*ids, name, time) in enumerate(finishes)
        ],
    )
    records_df = (
        compute_record_progression(tables)
        .orderBy("sex", "race_date")
        .select("athlete_name", "improvement_s")
    )
    assert records_df.collect() == [
        ("first woman", None),
        ("first holder", None),
        ("real record", 100),
        ("elite", 310),
    ]


def test_detects_paces_and_gaps_inconsistent_with_finish_times(spark):
    published_times = [
        (300, 1500, 0),
        (321, 1600, 101),
        (170, 1700, None),
        (None, 1800, 30),
    ]
    results = [
        (n, 1, 1, 1, n, None, "x", None, *times)
        for n, times in enumerate(published_times, 1)
    ]
    mismatches_df = find_pace_and_gap_mismatches(
        create_dataframes(spark, modalities=[(1, 1, 5)], race_results=results)
    )
    assert sorted(mismatches_df.collect()) == [
        (3, 1, "pace_s", 170, 340),
        (4, 1, "gap_s", 30, 300),
    ]


def test_city_variants_map_to_most_used_spelling_in_state(spark):
    cities = [
        (1, "Sao Paulo", 1),
        (2, "São Paulo", 1),
        (3, " SÃO  PAULO", 1),
        (4, "Sao Paulo", 2),
        (5, "Santos", 1),
    ]
    races = [(n, "", "", "", city_id) for n, city_id in enumerate([1, 2, 2, 4])]
    variants_df = find_city_variants(
        **create_dataframes(spark, cities=cities, races=races)
    )
    assert sorted(variants_df.collect()) == [
        (1, "Sao Paulo", 1, 2, "São Paulo"),
        (3, " SÃO  PAULO", 0, 2, "São Paulo"),
    ]


@parametrize_queries("course_difficulty")
@parametrize_datasets("awkward")
def test_course_difficulty_is_scale_invariant(spark, answer, data_dir):
    tables = open_tables(spark, data_dir)
    doubled_df = tables["race_results"].withColumn("finish_s", 2 * col("finish_s"))
    assert_has_rows(
        estimate_course_difficulties(
            {"race_results": doubled_df, "modalities": tables["modalities"]}
        ),
        collect_rows(answer),
    )


@parametrize_queries("athlete_strength_rank")
@parametrize_datasets("awkward")
def test_strengths_sum_to_athlete_count(answer):
    strengths = [row.strength for row in answer.collect()]
    assert sum(strengths) == pytest.approx(len(strengths)) and min(strengths) >= 0.15


@parametrize_queries("calendar_clashes")
def test_calendar_clashes_are_symmetric(answer):
    races = {row.race_id: row for row in answer.collect()}
    assert sum(race.rivals for race in races.values()) % 2 == 0
    assert all(
        races[race.nearest_race_id].days_apart <= race.days_apart
        for race in races.values()
        if race.rivals
    )


@parametrize_queries("finishers_rollup")
def test_each_rollup_level_sums_to_grand_total(answer, data_dir):
    modalities = read_rows(data_dir, "modalities")
    counts = Counter()
    finishers = Counter()
    for row in answer.collect():
        counts[row.depth] += row.modality_count
        finishers[row.depth] += row.finishers or 0
    assert counts == dict.fromkeys(range(4), len(modalities))
    assert finishers == dict.fromkeys(
        range(4), sum(max(row["finishers"] or 0, 0) for row in modalities)
    )
