"""Brute-force checks of graph and similarity operators, and entity resolution tests. All names are fictitious."""

import random
from datetime import date
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from largada.analytics.views import with_athlete
from largada.models import identity
from largada.models.identity import PLACEHOLDER_NAMES, identify_people
from largada.models.matching import similar_races, cluster_name_spellings
from largada.models.namesakes import match_log_odds, summary, with_closest_anchor
from largada.operators.graphs import connected_components
from largada.operators.similarity import (
    NUM_BANDS,
    find_band_collisions,
    compute_minhash_bands,
)
from largada.schema import STORE_TABLES
from largada.sources.store import open_tables
from largada.sources.workspace import Workspace
from tests.comparing import assert_has_rows, parametrize_queries, read_rows
from tests.made_up import START_TIME, make_df


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        diagonal, row[0] = row[0], i
        for j, right_char in enumerate(right, 1):
            diagonal, row[j] = row[j], min(
                row[j] + 1, row[j - 1] + 1, diagonal + (left_char != right_char)
            )
    return row[-1]


def group_members_by_label(rows, member_col, label_col):
    groups = {}
    for row in rows:
        groups.setdefault(row[label_col], set()).add(row[member_col])
    return {frozenset(group) for group in groups.values()}


@pytest.mark.parametrize("shuffled", [False, True])
def test_long_chain_forms_one_connected_component(spark, shuffled):
    chain = random.Random(1).sample(range(200), 200) if shuffled else list(range(200))
    edges_df = spark.createDataFrame(
        [*zip(chain, chain[1:]), (501, 500), (500, 501), (7, 7)],
        "node long, other long",
    )
    roots = dict(connected_components(edges_df, Workspace(spark, "test")).collect())
    assert roots == {501: 500} | dict.fromkeys(range(1, 200), 0)


def test_name_clusters_match_components_at_edit_distance_one(spark):
    rng = random.Random(2)
    names = sorted(
        {"".join(rng.choices("abcd🏃", k=rng.randint(1, 7))) for _ in range(350)}
    )
    clusters = {name: {name} for name in names}
    for left, right in combinations(names, 2):
        if edit_distance(left, right) == 1:
            merged = clusters[left] | clusters[right]
            clusters |= dict.fromkeys(merged, merged)
    actual = cluster_name_spellings(
        make_df(spark, "race_results", [{"athlete_name": name} for name in names])
    ).collect()
    assert group_members_by_label(actual, "athlete", "cluster_name") == {
        frozenset(group) for group in clusters.values()
    }


@pytest.mark.parametrize("threshold", [Fraction(7, 10), Fraction(2, 5)])
def test_similar_races_recall_against_brute_force(spark, threshold):
    rng = random.Random(3)
    words = ["volta ", "do ", "sol ", "mar ", "são ", "a", "10k", "🏃"]
    races = [
        (n, rng.randrange(2), "".join(rng.choices(words, k=rng.randint(1, 6))).strip())
        for n in range(400)
    ]
    expected = []
    for (race_id, day, name), (other_id, other_day, other_name) in combinations(
        races, 2
    ):
        a, b = (
            {text[i : i + 3] for i in range(len(text) - 2)}
            for text in (name, other_name)
        )
        if day == other_day and a and Fraction(len(a & b), len(a | b)) >= threshold:
            expected.append(
                {
                    "race_id": race_id,
                    "other_race_id": other_id,
                    "similarity": len(a & b) / len(a | b),
                }
            )
    assert any(pair["similarity"] == float(threshold) for pair in expected)
    rows = [dict(zip(("race_id", "date_id", "race_name"), race)) for race in races]
    assert_has_rows(
        similar_races(make_df(spark, "races", rows), threshold, exhaustive=True),
        expected,
    )

    approx = {
        tuple(row)
        for row in similar_races(make_df(spark, "races", rows), threshold).collect()
    }
    exact = {tuple(pair.values()) for pair in expected}
    assert {pair for pair in exact if pair[2] == 1} <= approx <= exact and len(
        approx
    ) >= 0.95 * len(exact)


def test_lsh_collisions_in_large_block_scale_with_true_matches(spark, large_dir):
    names = sorted(
        {
            " ".join(row["race_name"].lower().split())
            for row in read_rows(large_dir, "races")
        }
        - {""}
    )[::2]
    ngrams = [{name[i : i + 3] for i in range(len(name) - 2)} for name in names]
    exact = {
        (a, b)
        for (a, x), (b, y) in combinations(enumerate(ngrams), 2)
        if 17 * len(x & y) >= 7 * (len(x) + len(y))
    }
    df = spark.createDataFrame(
        [(n, 0, name) for n, name in enumerate(names)],
        "node long, block int, text string",
    )
    collisions = find_band_collisions(
        compute_minhash_bands(df, Fraction(7, 10))
    ).collect()
    assert len(exact & set(collisions)) >= 0.95 * len(exact)
    assert (
        len(collisions) < NUM_BANDS * len(exact)
        and len(set(collisions)) < len(names) ** 2 / 100
    )


def test_disambiguates_namesakes_and_merges_misspellings(spark):
    categories = ["M2029", "M2529", "M5059", "F2029", "GERAL"]
    # Fields: true identity, name, category, team, state, 10 km time in minutes.
    records = [
        *[("young", "João Silva", "M2029", "Sol", 1, 45)] * 3,
        ("young", "JOAO  SILVA", "M2529", None, 2, 46),
        ("young", "João Slva", "GERAL", "Sol", 3, 44),
        *[("old", "João Silva", "M5059", None, 2, 70)] * 2,
        ("old", "João Silva", "GERAL", "AVULSO", 2, 72),
        ("woman", "Darci Melo", "F2029", None, 1, 50),
        ("man", "Darci Melo", "M2029", None, 1, 50),
        *[
            ("fast", "Ana Lima", "F2029", "Sol", 1, 40),
            ("slow", "Ana Lima", "F2029", "Lua", 3, 75),
        ]
        * 4,
        ("fast", "Ana Lima", "F2029", None, 2, 41),
        *[("moved", "Rui Costa", "M2029", "Sol", 1, 55)] * 3,
        *[("moved", "Rui Costa", "M2029", "Lua", 2, 54)] * 3,
        *[("ageless", "Eva Reis", "GERAL", None, 1, 0)] * 2,
        *[
            (f"unknown {n}", name, "M2029", None, 1, 60)
            for n, name in enumerate([" ", "ATLETA SEM CADASTRO"] * 2)
        ],
    ]
    rows = {
        "categories": list(enumerate(categories)),
        "cities": [(state, "Cidade", state) for state in (1, 2, 3)],
        "calendar_dates": [
            (n, date.fromordinal(738_000 + 7 * n)) for n in range(len(records))
        ],
        "races": [
            (n, "", "", "", record[4], n, START_TIME)
            for n, record in enumerate(records)
        ],
        "modalities": [(n, n, 10, None) for n in range(len(records))],
        "race_results": [
            (
                n,
                n,
                n,
                categories.index(category),
                1,
                None,
                name,
                team,
                None,
                60 * minutes,
                None,
            )
            for n, (_, name, category, team, _, minutes) in enumerate(records)
        ],
    }
    people = identify_people(
        {name: make_df(spark, name, table) for name, table in rows.items()}
    ).collect()
    ground_truth = [(n, record[0]) for n, record in enumerate(records)]
    assert group_members_by_label(
        people, "result_id", "person_id"
    ) == group_members_by_label(ground_truth, 0, 1)


def test_splits_namesakes_with_conflicting_results(spark):
    # Fields: true identity, name, team, day, state, bib, 10 km time in minutes. Each (day, state) is one modality.
    records = [
        *(("quick", "Rui Melo", None, day, 1, "1", 35) for day in range(5)),
        *(("slow", "Rui Melo", None, day, 1, "2", 80) for day in range(6)),
        *(("twin a", "Ivo Reis", "Sol", day, 1, "3", 50) for day in range(3)),
        *(("twin b", "Ivo Reis", "Sol", day, 1, "4", 53) for day in range(2, 4)),
        *(
            (f"in {state}", "Davi Luz", None, day, state, "5", 50)
            for day in range(5)
            for state in (1, 2)
        ),
        *(
            (f"club in {n}", "Caio Paz", "Sol", day, n, None, 50)
            for n in (1, 2)
            for day in range(2 * n)
        ),
        *(
            (f"at {minutes}", "Nuno Vaz", "Sol", day, 1, "6", minutes)
            for day, minutes in enumerate([38, 75] * 3)
        ),
        *(
            ("loaded twice", "Otto Braga", None, day // 2, 1, "7", 50)
            for day in range(4)
        ),
        *(
            ("one wrong listing", "Tito Sales", None, day, state, "8", 50)
            for day, state in [(0, 1), (0, 2), (1, 1)]
        ),
    ]
    races = {10 * day + state: (day, state) for day in range(6) for state in (1, 2)}
    rows = {
        "categories": [(1, "M3039")],
        "cities": [(state, "Cidade", state) for state in (1, 2)],
        "calendar_dates": [
            (day, date.fromordinal(738_000 + 7 * day)) for day in range(6)
        ],
        "races": [
            (n, "", "", "", state, day, START_TIME) for n, (day, state) in races.items()
        ],
        "modalities": [(n, n, 10, None) for n in races],
        "race_results": [
            (
                n,
                10 * day + state,
                10 * day + state,
                1,
                1,
                bib,
                name,
                team,
                None,
                60 * minutes,
                None,
            )
            for n, (_, name, team, day, state, bib, minutes) in enumerate(records)
        ],
    }
    people = identify_people(
        {name: make_df(spark, name, table) for name, table in rows.items()}
    ).collect()
    ground_truth = [(n, record[0]) for n, record in enumerate(records)]
    assert group_members_by_label(
        people, "result_id", "person_id"
    ) == group_members_by_label(ground_truth, 0, 1)


def test_closest_anchor_matches_brute_force(spark):
    rng = random.Random(5)
    results = [
        (
            n,
            n // 2,
            n // 200,
            rng.choice([None, "a", "b", "c"]),
            rng.choice([None, 1, 2, 3]),
            form,
            day,
        )
        for n in range(600)
        for form in [None if n // 2 % 9 == 0 else rng.randrange(100) / 100]
        for day in [
            (
                None
                if n // 2 % 11 == 0
                else date(2000 + n // 2 % 13 + rng.randrange(2), 1, 1)
            )
        ]
    ]
    schema = "result_id long, stint int, name int, team string, state_id int, form double, race_date date"
    groups_df = (
        spark.createDataFrame(results, schema)
        .groupBy("name", "stint")
        .agg(summary().alias("own"))
    )
    groups_df = Workspace(spark, "test").keep(
        groups_df.withColumn("is_founder", col("stint") % 4 == 0)
    )
    anchors_df = groups_df.where("is_founder").selectExpr("name", "own AS rival")
    best_anchor_id = F.max(struct(match_log_odds(col("own"), col("rival")), "rival"))[
        "rival"
    ]["first_id"]
    expected_df = (
        groups_df.where("NOT is_founder")
        .join(anchors_df, "name")
        .groupBy("stint")
        .agg(best_anchor_id)
    )
    actual_df = (
        with_closest_anchor(groups_df, ["name"])
        .where("NOT is_founder")
        .select("stint", "founder")
    )
    assert dict(actual_df.collect()) == dict(expected_df.collect())


@parametrize_queries("resolve_athletes")
def test_each_result_resolves_to_exactly_one_person(answer, data_dir):
    people = answer.collect()
    result_ids = [row["result_id"] for row in read_rows(data_dir, "race_results")]
    assert sorted(row.result_id for row in people) == sorted(result_ids)
    assert {
        min(group) for group in group_members_by_label(people, "result_id", "person_id")
    } == {row.person_id for row in people}


def test_resolves_injected_name_collisions_with_high_precision_and_recall(
    spark, sample_dir
):
    tables = {name: open_tables(spark, sample_dir)[name] for name in STORE_TABLES}
    clusters_df = cluster_name_spellings(tables["race_results"]).where(
        ~col("cluster_name").rlike(PLACEHOLDER_NAMES)
    )
    ground_truth = (
        with_athlete(tables["race_results"])
        .join(clusters_df, "athlete")
        .select("result_id", "cluster_name")
    )
    ground_truth = ground_truth.toPandas()
    names = sorted(set(ground_truth.cluster_name))
    random.Random(4).shuffle(names)
    shared_names = {name: names[i - i % 2] for i, name in enumerate(names)}
    renamed_df = spark.createDataFrame(
        ground_truth.assign(athlete_name=ground_truth.cluster_name.map(shared_names))
    )
    tables["race_results"] = (
        tables["race_results"].drop("athlete_name").join(renamed_df, "result_id")
    )
    people = identify_people(tables).toPandas().merge(ground_truth, on="result_id")

    def count_matching_pairs(*columns):
        sizes = people.groupby(list(columns)).size()
        return (sizes * (sizes - 1)).sum()

    true_positives = count_matching_pairs("person_id", "cluster_name")
    assert (
        count_matching_pairs("cluster_name") / count_matching_pairs("person_name")
        < 0.75
    )
    assert true_positives / count_matching_pairs("person_id") > 0.93
    assert true_positives / count_matching_pairs("cluster_name") > 0.93


def high_collision_tables(spark):
    """Build tables with enough name, race and bib collisions to trigger every rule. Some foreign keys are orphaned."""
    rng = random.Random(6)
    names = [letter * 4 for letter in "abcdefghijklmnopqrstuvwxyz"]
    rows = {
        "categories": list(enumerate(["M2029", "M2539", "M3539", "F2029", "GERAL"])),
        "cities": [(state, "Cidade", state) for state in range(3)],
        "calendar_dates": [(day, date(2018 + day, 5, 1)) for day in range(4)],
        "races": [(n, "", "", "", n % 4, n % 5, START_TIME) for n in range(20)],
        "modalities": [(n, n, 10, None) for n in range(19)],
        "race_results": [
            (
                n,
                race,
                modality,
                rng.randrange(6),
                1,
                bib,
                name,
                team,
                None,
                60 * minutes,
                None,
            )
            for n, name in enumerate(rng.choices(names, range(1, 27), k=1200))
            for race in [rng.choice([*range(21), None])]
            for modality in [rng.choice([race] * 9 + [None])]
            for bib, team in [
                (rng.choice(["1", "2", "3", None]), rng.choice(["Sol", "Lua", None]))
            ]
            for minutes in [rng.choice([0, 38, 39, 40, 41, 70, 72, 75])]
        ],
    }
    return {name: make_df(spark, name, table) for name, table in rows.items()}


def test_common_name_threshold_does_not_change_output(spark, monkeypatch):
    tables = high_collision_tables(spark)
    baseline = sorted(identify_people(tables).collect())
    monkeypatch.setattr(identity, "COMMON_NAME_RESULTS", 10)
    assert sorted(identify_people(tables).collect()) == baseline
    assert len(baseline) == 1200 and len({row.person_id for row in baseline}) > 150


def test_results_are_materialized_once_then_shuffled_once(spark, monkeypatch, capsys):
    written_columns = []
    original_keep = Workspace.keep

    def keep_spy(workspace, df):
        written_columns.append(df.columns)
        return original_keep(workspace, df)

    monkeypatch.setattr(Workspace, "keep", keep_spy)
    identify_people(high_collision_tables(spark)).explain()
    assert sum("result_id" in columns for columns in written_columns) == 1
    assert capsys.readouterr().out.count(" Exchange ") == 1
