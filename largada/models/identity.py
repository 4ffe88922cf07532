"""Entity resolution for athletes: assign a person id to every result, although results identify runners only by name.

Spelling variants are clustered first. Each name is then split into people in three steps.

1. An age category implies a sex and a range of birth years. The smallest set of *cohorts* (sex and birth year)
   that covers all ranges of a name represents people who must be distinct. A result that fits several cohorts
   is assigned to the best match on team, state, active years and pace.
2. Within a cohort, results are grouped into *stints* by team, or by state if they have no team, and split further
   at clear gaps in pace. The largest stint is an *anchor*, which defines a person. So is any stint that differs
   from it in two of team, state and pace, or drastically in pace. Other stints merge into the closest anchor.
3. One person cannot have two bibs in a modality, or repeatedly race in two states on the same day. Such
   conflicting results become separate anchors, and the person's remaining results merge into the closest one.

Results are compared with a few group summaries, never pairwise. They are repartitioned by name once, and all
three steps run as window functions with no further shuffle. Only skewed names, too common for one task, run the
same steps as aggregations and joins, which Spark can parallelize at the cost of another shuffle each time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    dense_rank,
    desc,
    expr,
    first,
    inline,
    lag,
    least,
    lit,
    max_by,
    row_number,
    size,
    sort_array,
    sqrt,
    struct,
    substring,
    try_divide,
    try_element_at,
    when,
    year,
)

from largada.analytics.views import category_sex, with_date
from largada.functions.text import NO_TEAM, name_key, null_if_empty, strip
from largada.models.matching import cluster_name_spellings
from largada.models.namesakes import (
    FORM_NOISE,
    UNKNOWN_FORM,
    one_if,
    match_log_odds,
    summary,
    with_closest_anchor,
    with_closest_anchor_by_window,
)
from largada.operators.groups import build_lookup_table, semi_join, tasks_for
from largada.sources.tables import Tables
from largada.sources.workspace import Workspace

# Placeholder names that organizers use for unidentified finishers.
PLACEHOLDER_NAMES = r"sem (cadastro|nome|identifica)|n[aã]o (identificad|cadastrad|informad)|desconhecid"

# Finish time scales with distance to this power (Riegel, "Athletic Records and Human Endurance", 1981).
ENDURANCE_EXPONENT = 1.06
# How much one person's form (distance-adjusted log finish time) drifts over a career.
FORM_DRIFT = 0.03
# Groups with at least this many results, separated by more than this gap in form, belong to different people.
RESULTS_FOR_A_PACE = 3
PACE_GAP = 4 * FORM_NOISE
# Minimum results in a stint for its most frequent state to count as a home state.
RESULTS_FOR_A_HOME = 3
# Minimum share of a person's results for a state to count as a home state rather than travel.
SHARE_FOR_A_HOME = 0.25
# Skew threshold: a name with more results than this is never processed in a single task.
COMMON_NAME_RESULTS = 2000

COHORT = ["person_name", "sex", "born"]
STINT = [*COHORT, "stint", "pace_group"]
PART = ["draft", "is_founder", "side"]
EVIDENCE = ["team", "state_id", "race_date", "form", "modality_id", "bib"]


def identify_people(
    tables: Tables, placeholder_pattern: str = PLACEHOLDER_NAMES
) -> DataFrame:
    """Return ``person_id`` and ``person_name`` for every ``result_id``.

    The id is the person's lowest ``result_id``. A result with a blank or placeholder name is treated as a
    separate person with a null name.
    """
    results = tables["race_results"]
    workspace = Workspace(results.sparkSession, "identity")
    spellings = cluster_name_spellings(results).filter(
        ~col("cluster_name").rlike(placeholder_pattern)
    )
    spellings = workspace.keep(
        spellings.selectExpr("athlete", "nullif(cluster_name, athlete) AS respelled")
    )
    observations = workspace.keep(_build_observations(tables, spellings, workspace))
    named = observations.filter(col("person_name").isNotNull())
    unnamed = observations.filter(col("person_name").isNull()).select(
        "result_id", "result_id", "person_name"
    )

    name_counts = named.groupBy("person_name").count()
    skewed_names = workspace.keep(
        name_counts.filter(col("count") > COMMON_NAME_RESULTS).select("person_name")
    )
    people = _resolve_people_by_window(
        named.join(skewed_names, "person_name", "left_anti"), tasks_for(observations)
    )
    if not skewed_names.isEmpty():
        skewed_observations = workspace.keep(
            named.join(skewed_names, "person_name", "left_semi")
        )
        people = people.union(_resolve_people_by_join(skewed_observations, workspace))
    return people.union(unnamed)


def _resolve_people_by_window(
    observations: DataFrame, num_partitions: int
) -> DataFrame:
    """Resolve names into people with one shuffle, which every window reuses because it partitions by name first."""
    candidates = _find_candidate_cohorts(
        observations.repartition(num_partitions, "person_name").transform(_with_cohorts)
    )
    cohort_summary = summary(Window.partitionBy(*COHORT), only=col("is_certain"))
    scored = candidates.withColumn("usual", cohort_summary).select(
        "result_id", *COHORT, *EVIDENCE, _cohort_match_score().alias("fit")
    )
    ranked = scored.withColumn(
        "rank", row_number().over(_name_window("result_id").orderBy(desc("fit")))
    )
    assigned = _with_pace_groups_by_window(
        ranked.filter("rank = 1").drop("fit", "rank").withColumn("stint", _stint_key())
    )

    stints = (
        assigned.withColumn("own", summary(Window.partitionBy(*STINT)))
        .withColumn("main", F.max("own").over(Window.partitionBy(*COHORT)))
        .withColumn("is_founder", _is_anchor_stint())
    )
    drafts = with_closest_anchor_by_window(stints, COHORT).selectExpr(
        "result_id", "person_name", "founder AS draft", *EVIDENCE
    )
    person_id = F.min("result_id").over(_name_window("founder"))
    return _resolve_conflicts_by_window(drafts).select(
        "result_id", person_id.alias("person_id"), "person_name"
    )


def _resolve_people_by_join(observations: DataFrame, workspace: Workspace) -> DataFrame:
    """Resolve skewed names into people without moving all results of a name into one partition."""
    cohorts = workspace.keep(
        observations.groupBy("person_name").agg(
            _derive_cohorts(collect_set("band")).alias("cohorts")
        )
    )
    assigned = _assign_best_cohort(
        observations.join(cohorts, "person_name")
    ).withColumn("stint", _stint_key())
    assigned = workspace.keep(_with_pace_groups(workspace.keep(assigned)))
    stints = workspace.keep(
        _with_anchor_flag(assigned.groupBy(*STINT).agg(summary().alias("own")))
    )
    stint_anchors = with_closest_anchor(stints, COHORT).selectExpr(
        *STINT, "founder AS draft"
    )
    people = workspace.keep(
        _resolve_conflicts(
            workspace.keep(assigned.join(stint_anchors, STINT)), workspace
        )
    )

    person_ids = build_lookup_table(
        people, ["founder"], F.min("result_id").alias("person_id")
    )
    return people.join(person_ids, "founder").select(
        "result_id", "person_id", "person_name"
    )


def _name_window(*key: str) -> WindowSpec:
    return Window.partitionBy("person_name", *key)


def _build_race_lookup(tables: Tables) -> DataFrame:
    """Return the distance, state and date of each referenced race and modality, so results need only one join."""
    return (
        tables["race_results"]
        .select("race_id", "modality_id")
        .distinct()
        .join(
            tables["modalities"].select("modality_id", "distance"),
            "modality_id",
            "left",
        )
        .join(tables["races"], "race_id", "left")
        .join(tables["cities"], "city_id", "left")
        .transform(with_date, tables, "left")
        .selectExpr(
            "race_id AS start_race",
            "modality_id AS start_modality",
            "distance",
            "state_id",
            "race_date",
        )
    )


def _build_observations(
    tables: Tables, spellings: DataFrame, workspace: Workspace
) -> DataFrame:
    """Extract the matching features of each result. A feature is null where a foreign key has no match."""
    min_age, max_age = (
        substring("category_name", pos, 2).try_cast("int") for pos in (2, 4)
    )
    age_categories = tables["categories"].filter(
        category_sex().isNotNull() & (min_age <= max_age)
    )
    age_categories = age_categories.withColumns(
        {"sex": category_sex(), "youngest": min_age, "oldest": max_age}
    )
    race_lookup = workspace.keep(_build_race_lookup(tables))
    return (
        tables["race_results"]
        .withColumns({"athlete": name_key("athlete_name"), "team": name_key("team")})
        .withColumn("bib", null_if_empty(strip("bib_number")))
        .join(
            race_lookup,
            expr("race_id <=> start_race AND modality_id <=> start_modality"),
            "left",
        )
        .join(
            spellings.withColumnRenamed("athlete", "spelling"),
            expr("athlete = spelling"),
            "left",
        )
        .join(age_categories, "category_id", "left")
        .withColumn("race_year", year("race_date"))
        .selectExpr(
            "result_id",
            "coalesce(respelled, spelling) AS person_name",
            # Organizers compute age on race day or at year end, so the birth year may be one year earlier.
            """if(race_year + youngest IS NULL, NULL,
                struct(sex, race_year - youngest AS born, race_year - oldest - 1 AS earliest)) AS band""",
            f"if(team IN ('', '{NO_TEAM}'), NULL, team) AS team",
            "state_id",
            "race_date",
            f"round(ln(finish_s) - {ENDURANCE_EXPONENT} * ln(distance), 2) AS form",
            "modality_id",
            "bib",
        )
    )


def _derive_cohorts(bands: Column) -> Column:
    """Return the smallest set of cohorts that covers a name's age bands.

    Scans the distinct bands by sex and latest birth year, adding a cohort whenever a band does not contain
    the previous one. This greedy choice is optimal.
    """

    def add_cohort_if_uncovered(cohorts: Column, band: Column) -> Column:
        is_covered = _band_matches_cohort(band, try_element_at(cohorts, lit(-1)))
        return when(is_covered, cohorts).otherwise(
            array_append(cohorts, band.dropFields("earliest"))
        )

    empty_cohorts = array().cast("array<struct<sex: string, born: int>>")
    return aggregate(sort_array(bands), empty_cohorts, add_cohort_if_uncovered)


def _with_cohorts(sightings: DataFrame) -> DataFrame:
    """Add each name's ``cohorts``, computed once on its first result and copied to the other rows."""
    name_window = _name_window()
    temp_columns = {
        "bands": collect_set("band").over(name_window),
        "first_id": F.min("result_id").over(name_window),
    }
    first_row_cohorts = when(
        col("result_id") == col("first_id"), _derive_cohorts(col("bands"))
    )
    cohorts = first(first_row_cohorts, ignorenulls=True).over(name_window)
    return (
        sightings.withColumns(temp_columns)
        .withColumn("cohorts", cohorts)
        .drop(*temp_columns)
    )


def _band_matches_cohort(band: Column, cohort: Column) -> Column:
    return (band["sex"] == cohort["sex"]) & cohort["born"].between(
        band["earliest"], band["born"]
    )


def _find_candidate_cohorts(sightings: DataFrame) -> DataFrame:
    """Explode each result into its matching cohorts (``sex``, ``born``). ``is_certain`` flags a unique match."""
    band = col("band")
    default_cohorts = array(struct(lit("").alias("sex"), lit(0).alias("born")))
    matching_cohorts = F.filter(
        "cohorts", lambda cohort: band.isNull() | _band_matches_cohort(band, cohort)
    )
    candidates = sightings.withColumn(
        "cohorts",
        when(size("cohorts") > 0, matching_cohorts).otherwise(default_cohorts),
    )
    return candidates.select(
        "*", (size("cohorts") == 1).alias("is_certain"), inline("cohorts")
    )


def _cohort_match_score() -> Column:
    """Score a result against the cohort summary in ``usual``. Higher is better."""
    result_summary = expr(
        "struct(team, state_id, form, race_date AS first_day, race_date AS last_day)"
    )
    return struct(
        match_log_odds(result_summary, col("usual")), "usual.results", "sex", "born"
    )


def _assign_best_cohort(sightings: DataFrame) -> DataFrame:
    """Add the ``sex`` and ``born`` of the best-matching cohort. Cohort summaries use only unambiguous results."""
    candidates = _find_candidate_cohorts(sightings)
    cohort_summaries = build_lookup_table(
        candidates.filter("is_certain"), COHORT, summary().alias("usual")
    )
    best_match = max_by(struct(*COHORT, *EVIDENCE), _cohort_match_score()).alias("best")
    return (
        candidates.join(cohort_summaries, COHORT, "left")
        .groupBy("result_id")
        .agg(best_match)
        .select("result_id", "best.*")
    )


def _stint_key() -> Column:
    return coalesce(
        concat(lit("team "), "team"), concat_ws(" ", lit("state"), "state_id")
    )


def _split_on_pace_gaps(df: DataFrame, results: Column) -> DataFrame:
    """Add ``pace_group``, a running count of clear ``form`` gaps in a stint. ``results`` is each row's result count."""
    stint_window = Window.partitionBy(*STINT[:-1])
    by_form = stint_window.orderBy("form")
    faster_count = (
        F.sum(results).over(by_form.rowsBetween(Window.unboundedPreceding, 0)) - results
    )
    smaller_count = least(
        faster_count, F.sum(results).over(stint_window) - faster_count
    )
    follows_gap = (col("form") - lag("form").over(by_form) > PACE_GAP) & (
        smaller_count >= RESULTS_FOR_A_PACE
    )
    return (
        df.withColumn("gap", one_if(follows_gap))
        .withColumn("pace_group", F.sum("gap").over(by_form))
        .drop("gap")
    )


def _with_pace_groups_by_window(df: DataFrame) -> DataFrame:
    return _split_on_pace_gaps(df, one_if(col("form").isNotNull()))


def _with_pace_groups(df: DataFrame) -> DataFrame:
    """Add ``pace_group``, pre-aggregating so that only the distinct ``form`` values of a stint are sorted."""
    key = [*STINT[:-1], "form"]
    form_counts = _split_on_pace_gaps(
        df.dropna(subset="form").groupBy(*key).count(), col("count")
    )
    pace_groups = form_counts.select(*key, "pace_group").filter("pace_group > 0")
    return df.join(pace_groups, key, "left").fillna({"pace_group": 0})


def _is_anchor_stint() -> Column:
    """Check whether the stint (``own``) is its cohort's largest (``main``) or differs enough to be another person."""
    stint, largest = col("own"), col("main")
    form_gap = F.abs(stint["form"] - largest["form"])
    standard_error = sqrt(
        FORM_NOISE**2 * (1 / stint["results"] + 1 / largest["results"]) + FORM_DRIFT**2
    )
    differences = [
        # People change teams, so a different team only counts if the date ranges overlap.
        (stint["team"] != largest["team"])
        & (stint["first_day"] <= largest["last_day"])
        & (largest["first_day"] <= stint["last_day"]),
        (stint["state_id"] != largest["state_id"])
        & (stint["results"] >= RESULTS_FOR_A_HOME),
        form_gap > 3 * standard_error,
        (form_gap > PACE_GAP) & (stint["results"] >= RESULTS_FOR_A_PACE),
    ]
    return (stint["first_id"] == largest["first_id"]) | (
        sum(map(one_if, differences)) >= 2
    )


def _with_anchor_flag(stints: DataFrame) -> DataFrame:
    """Add ``is_founder``, which flags anchor stints."""
    with_largest = stints.join(
        build_lookup_table(stints, COHORT, F.max("own").alias("main")), COHORT
    )
    return with_largest.select(*stints.columns, _is_anchor_stint().alias("is_founder"))


def _with_conflict_groups(drafts: DataFrame) -> DataFrame:
    """Group conflicting results by ``side`` as anchors (``is_founder``). Every other result gets its own group."""
    has_conflict = col("lane").isNotNull() | col("clashes").isNotNull()
    group_key = concat_ws(
        " ", coalesce("lane", lit(1)), when(col("is_split_by_state"), col("state_id"))
    )
    group_key = when(has_conflict, group_key).otherwise(col("result_id").cast("string"))
    return drafts.withColumns({"is_founder": has_conflict, "side": group_key})


def _resolve_conflicts(drafts: DataFrame, workspace: Workspace) -> DataFrame:
    """Return each result's anchor id (``founder``), splitting any provisional person (``draft``) with conflicts."""
    bib_ranks = workspace.keep(_rank_conflicting_bibs(drafts))
    state_conflicts = workspace.keep(_find_state_conflicts(drafts))
    split_by_state = state_conflicts.select(
        "draft", lit(True).alias("is_split_by_state")
    ).distinct()
    grouped = workspace.keep(
        semi_join(
            drafts,
            bib_ranks.select("draft").union(state_conflicts.select("draft")),
            ["draft"],
        )
        .join(bib_ranks, ["draft", "modality_id", "bib"], "left")
        .join(state_conflicts, ["draft", "race_date", "state_id"], "left")
        .join(split_by_state, "draft", "left")
        .transform(_with_conflict_groups)
    )
    group_anchors = with_closest_anchor(
        workspace.keep(grouped.groupBy(*PART).agg(summary().alias("own"))), ["draft"]
    )
    resolved = drafts.join(
        grouped.join(group_anchors, PART).select("result_id", "founder"),
        "result_id",
        "left",
    )
    return resolved.select(
        "result_id", "person_name", coalesce("founder", "draft").alias("founder")
    )


def _resolve_conflicts_by_window(drafts: DataFrame) -> DataFrame:
    """Window-based equivalent of ``_resolve_conflicts``. A person with no conflicts stays in one group."""
    grouped = _with_conflict_groups(_with_state_conflicts(_with_bib_ranks(drafts)))
    grouped = grouped.withColumn(
        "side", when(F.max("is_founder").over(_name_window("draft")), col("side"))
    )
    resolved = with_closest_anchor_by_window(
        grouped.withColumn("own", summary(_name_window(*PART))),
        ["person_name", "draft"],
    )
    return resolved.select(
        "result_id", "person_name", coalesce("founder", "draft").alias("founder")
    )


def _with_bib_ranks(drafts: DataFrame) -> DataFrame:
    """Add the bib rank (``lane``) as defined by ``_rank_conflicting_bibs``, or null if there is no conflict."""
    modality_window = _name_window("draft", "modality_id")
    bib = col("bib")
    best_form = coalesce(
        F.min("form").over(_name_window("draft", "modality_id", "bib")),
        lit(-UNKNOWN_FORM),
    )
    has_conflict = (
        (F.min(bib).over(modality_window) < F.max(bib).over(modality_window))
        & bib.isNotNull()
        & col("modality_id").isNotNull()
    )
    with_bib_form = drafts.withColumn("bib_form", best_form).withColumn(
        "bib_form", when(has_conflict, col("bib_form"))
    )
    bib_rank = dense_rank().over(
        modality_window.orderBy(asc_nulls_last("bib_form"), bib)
    )
    return with_bib_form.withColumn(
        "lane", when(col("bib_form").isNotNull(), bib_rank)
    ).drop("bib_form")


def _with_state_conflicts(drafts: DataFrame) -> DataFrame:
    """Add ``is_split_by_state`` and ``clashes`` (true for conflicts as in ``_find_state_conflicts``, else null)."""
    person_window = _name_window("draft")
    day_window = _name_window("draft", "race_date")
    dated_state = when(col("race_date").isNotNull(), col("state_id"))
    state_share = try_divide("in_state", count(dated_state).over(person_window))
    state, team, form = (
        when(col("is_home"), col(name)) for name in ("state_id", "team", "form")
    )
    team_differs = F.min(team).over(day_window) != F.max(team).over(day_window)
    team_or_pace_differs = team_differs | (
        F.max(form).over(day_window) - F.min(form).over(day_window) > PACE_GAP
    )
    day_weight = when(
        col("result_id") == F.min("result_id").over(day_window),
        1 + one_if(team_or_pace_differs),
    )
    day_columns = {
        "clashes": F.min(state).over(day_window) < F.max(state).over(day_window),
        "weight": day_weight,
    }
    return (
        drafts.withColumn(
            "in_state", count(dated_state).over(_name_window("draft", "state_id"))
        )
        .withColumn(
            "is_home", dated_state.isNotNull() & (state_share >= SHARE_FOR_A_HOME)
        )
        .withColumns(day_columns)
        .withColumn(
            "is_split_by_state",
            F.sum(when(col("clashes"), col("weight"))).over(person_window) >= 2,
        )
        .withColumn(
            "clashes", expr("if(clashes AND is_home AND is_split_by_state, true, NULL)")
        )
        .drop("in_state", "is_home", "weight")
    )


def _rank_conflicting_bibs(drafts: DataFrame) -> DataFrame:
    """Rank the bibs of a person who has several in one modality. The rank (``lane``) is 1 for the fastest."""
    modality_key = ["draft", "modality_id"]
    best_form = coalesce(F.min("form"), lit(-UNKNOWN_FORM)).alias("form")
    bibs = drafts.dropna(subset="bib").groupBy(*modality_key, "bib").agg(best_form)
    window = Window.partitionBy(*modality_key)
    count_columns = {
        "ahead": F.sum("count").over(window.orderBy("form")) - col("count"),
        "bibs": F.sum("count").over(window),
    }
    form_counts = (
        bibs.groupBy(*modality_key, "form")
        .count()
        .withColumns(count_columns)
        .filter("bibs > 1")
    )
    bib_rank = col("ahead") + row_number().over(
        Window.partitionBy(*modality_key, "form").orderBy("bib")
    )
    return bibs.join(form_counts, [*modality_key, "form"]).select(
        *modality_key, "bib", bib_rank.alias("lane")
    )


def _find_state_conflicts(drafts: DataFrame) -> DataFrame:
    """Return the dates and states where a person has results in several states on the same day.

    Races can be listed under the wrong date or city, so only plausible home states are considered, and a
    single conflicting day counts only if team or pace also differs.
    """
    day_key = ["draft", "race_date"]
    eligible = drafts.dropna(subset=["race_date", "state_id"])
    state_share = col("count") / F.sum("count").over(Window.partitionBy("draft"))
    state_counts = (
        eligible.groupBy("draft", "state_id").count().withColumn("share", state_share)
    )
    eligible = eligible.join(
        state_counts.filter(col("share") >= SHARE_FOR_A_HOME), ["draft", "state_id"]
    )
    team_or_pace_differs = (F.min("team") != F.max("team")) | (
        F.max("form") - F.min("form") > PACE_GAP
    )
    day_flags = build_lookup_table(
        eligible,
        day_key,
        expr("min(state_id) < max(state_id) AS clashes"),
        team_or_pace_differs.alias("differs"),
    )
    total_weight = F.sum(1 + one_if(col("differs"))).over(Window.partitionBy("draft"))
    confirmed_conflicts = (
        day_flags.filter("clashes")
        .withColumn("weight", total_weight)
        .filter("weight >= 2")
    )
    return (
        eligible.join(confirmed_conflicts, day_key)
        .select(*day_key, "state_id", "clashes")
        .distinct()
    )
