"""Parse scraped result lines, resolve their modality, and determine which ones to insert."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    lower,
    map_from_entries,
    md5,
    struct,
    try_element_at,
    when,
)

from largada.functions.numbers import duration_seconds
from largada.functions.text import null_if_empty, slug_key, strip
from largada.operators.admission import DUPLICATE, INSERTED
from largada.operators.dimensions import build_id_lookup
from largada.operators.groups import build_lookup_table, semi_join
from largada.operators.pruning import prune_by_batch_ranges
from largada.schema import CATEGORIES, RACE_RESULTS
from largada.sources.tables import Tables
from largada.sources.workspace import Workspace

TEXT_COLUMNS = ("slug", "category_name", "bib_number", "athlete_name", "team")
TIME_COLUMNS = {"pace_s": "pace_text", "finish_s": "finish_text", "gap_s": "gap_text"}

BIB_KEY = ["modality_id", "category_name", "bib_number"]

UNKNOWN_RACE = "unknown_race"
UNKNOWN_MODALITY = "unknown_modality"
# The error code reported when a value violates each field's constraints, in validation order.
FIELDS_BY_ERROR_CODE = {
    "bad_category": CATEGORIES["category_name"],
    "bad_position": RACE_RESULTS["overall_pos"],
    "bad_bib": RACE_RESULTS["bib_number"],
    "bad_name": RACE_RESULTS["athlete_name"],
    "bad_team": RACE_RESULTS["team"],
    "bad_time": RACE_RESULTS["finish_s"],
}


def parse_lines(feed: DataFrame) -> DataFrame:
    """Trim text columns, convert blanks to null, and parse the three durations into seconds."""
    stripped = feed.withColumns(
        {name: strip(name) for name in (*TEXT_COLUMNS, *TIME_COLUMNS.values())}
    )
    text_exprs = {name: null_if_empty(name) for name in TEXT_COLUMNS}
    time_exprs = {
        name: duration_seconds(col(source_col))
        for name, source_col in TIME_COLUMNS.items()
    }
    return stripped.withColumns(text_exprs | time_exprs)


def validate_lines(feed: DataFrame, tables: Tables, workspace: Workspace) -> DataFrame:
    """Return one parsed row per ``line_id``, with ``race_id``, ``modality_id`` and any first error in ``fault``."""
    lines = parse_lines(feed.dropDuplicates(["line_id"]))
    return (
        lines.join(
            _get_referenced_races(feed, tables, workspace),
            lower("slug") == col("slug_key"),
            "left",
        )
        .withColumn("modality_id", try_element_at("modality_ids", col("distance")))
        .select(
            *lines.columns,
            "race_id",
            "modality_id",
            _first_validation_error().alias("fault"),
        )
    )


def assign_line_outcomes(validated: DataFrame, tables: Tables) -> DataFrame:
    """Add ``outcome``: the validation error if any, duplicate if the bib already exists, otherwise inserted.

    Bibs are deduplicated per modality and category against stored results and earlier valid lines, so a
    correction also counts as a duplicate. Valid lines without a bib cannot be matched and are always inserted.
    The input is read several times, so it should be materialized.
    """
    candidates = validated.filter(col("fault").isNull() & col("bib_number").isNotNull())
    # Filter stored results to the bibs in this batch, so a small load never shuffles a large store.
    stored = semi_join(
        tables["race_results"], candidates, ["modality_id", "bib_number"]
    )
    stored = stored.join(tables["categories"], "category_id")
    bib_lookup = build_lookup_table(
        candidates.select(*BIB_KEY, "line_id").unionByName(
            stored.select(*BIB_KEY), allowMissingColumns=True
        ),
        BIB_KEY,
        bool_or(col("line_id").isNull()).alias("is_stored"),
        F.min("line_id").alias("first_line"),
    )
    is_duplicate = col("is_stored") | (col("first_line") < col("line_id"))
    outcome = coalesce("fault", when(is_duplicate, DUPLICATE).otherwise(INSERTED))
    return validated.join(bib_lookup, BIB_KEY, "left").select(
        *validated.columns, outcome.alias("outcome")
    )


def filter_unprocessed_lines(
    lines: DataFrame, log: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return the materialized lines whose ``line_id`` is not logged. IDs beyond the logged range need no log scan."""
    logged_ids = semi_join(
        prune_by_batch_ranges(log, lines, "line_id").select("line_id"),
        lines,
        ["line_id"],
    )
    return lines.join(workspace.keep(logged_ids), "line_id", "left_anti")


def get_pending_lines(log: DataFrame) -> DataFrame:
    """Return logged lines whose only outcomes so far are an unknown race or modality, in the feed schema."""
    is_pending = col("outcome").isin(UNKNOWN_RACE, UNKNOWN_MODALITY)
    resolved = semi_join(log.filter(~is_pending), log.filter(is_pending), ["line_id"])
    pending = log.filter(is_pending).join(resolved, "line_id", "left_anti")
    return pending.drop(*TIME_COLUMNS, "race_id", "modality_id", "outcome", "slot")


def _get_referenced_races(
    feed: DataFrame, tables: Tables, workspace: Workspace
) -> DataFrame:
    """Return the stored races the feed references, keyed by ``slug_key``, with ``modality_ids`` by distance.

    Each distinct slug is looked up once. Materialized tables have a known size, so for a small feed
    Spark broadcasts the slugs and the matched races, and scans the store without shuffling it.
    """
    slugs = (
        feed.select("slug")
        .distinct()
        .select(slug_key("slug").alias("slug_key"))
        .filter("slug_key != ''")
    )
    matched = tables["races"].join(slugs, col("hash_slug") == md5("slug_key"))
    races = workspace.keep(build_id_lookup(matched, ["slug_key"], "race_id"))
    modalities = build_id_lookup(
        semi_join(tables["modalities"], races, ["race_id"]),
        ["race_id", "distance"],
        "modality_id",
    )
    ids_by_distance = map_from_entries(
        collect_list(struct(col("distance").cast("int"), "modality_id"))
    )
    modalities_by_race = modalities.groupBy("race_id").agg(
        ids_by_distance.alias("modality_ids")
    )
    return workspace.keep(races.join(modalities_by_race, "race_id", "left"))


def _first_validation_error() -> Column:
    error = when(col("race_id").isNull(), UNKNOWN_RACE)
    error = error.when(col("modality_id").isNull(), UNKNOWN_MODALITY)
    for error_code, field in FIELDS_BY_ERROR_CODE.items():
        error = error.when(field.refuses(col(field.name)), error_code)
    return error
