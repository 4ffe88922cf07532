"""DuckDB SQL for the audit and repair queries. The schema constraints are intentionally duplicated here."""

from largada.plans.common_sql import CHECKED_RECORDS, ENRICHED_RACES, strip_sql

_ID_COLUMNS = {
    "states": "state_id",
    "cities": "city_id",
    "calendar_dates": "date_id",
    "races": "race_id",
    "modalities": "modality_id",
    "categories": "category_id",
    "race_results": "result_id",
}

AUDIT_STORE_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{key}' AS key_columns, coalesce(sum(n), 0)::BIGINT AS checked_rows,
        count(*) FILTER (n > 1) AS repeated_keys, checked_rows - count(*) AS surplus_rows
    FROM (
        SELECT count(*) AS n FROM {table} WHERE {key.replace(",", " IS NOT NULL AND ")} IS NOT NULL GROUP BY {key}
    )"""
    for table, key in [
        *_ID_COLUMNS.items(),
        ("states", "state_name"),
        ("states", "state_code"),
        ("cities", "city_name,state_id"),
        ("calendar_dates", "cal_date"),
        ("races", "hash_slug"),
        ("modalities", "race_id,distance"),
        ("categories", "category_name"),
        ("race_results", "modality_id,category_id,bib_number"),
    ]
)

AUDIT_REQUIRED_VALUES = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, column_name,
        column_name NOT IN ('finishers', 'bib_number', 'team', 'pace_s', 'gap_s') AS is_required,
        count(*) AS row_count, count(*) - count(cell) AS null_count,
        count(*) FILTER ({strip_sql("cell")} = '') AS blank_count, NOT is_required OR null_count = 0 AS passed
    FROM (SELECT COLUMNS(*)::VARCHAR FROM {table}) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    GROUP BY column_name""" for table in _ID_COLUMNS)

AUDIT_RANGES_AND_LENGTHS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, {_ID_COLUMNS[table]} AS row_id, '{column}' AS column_name, '{rule}' AS rule,
        {column if rule == "range" else f"length({column})"}::BIGINT AS measured
    FROM {table} WHERE NOT (measured {constraint})"""
    for table, column, rule, constraint in [
        ("calendar_dates", "cal_day", "range", "BETWEEN 1 AND 31"),
        ("calendar_dates", "cal_month", "range", "BETWEEN 1 AND 12"),
        ("calendar_dates", "day_of_week", "range", "BETWEEN 1 AND 7"),
        ("modalities", "distance", "range", ">= 1"),
        ("modalities", "finishers", "range", ">= 0"),
        ("race_results", "overall_pos", "range", ">= 1"),
        ("states", "state_name", "length", "<= 100"),
        ("states", "state_code", "length", "<= 2"),
        ("cities", "city_name", "length", "<= 150"),
        ("races", "slug", "length", "<= 255"),
        ("races", "hash_slug", "length", "<= 32"),
        ("races", "race_name", "length", "<= 255"),
        ("categories", "category_name", "length", "<= 20"),
        ("race_results", "bib_number", "length", "<= 20"),
        ("race_results", "athlete_name", "length", "<= 255"),
        ("race_results", "team", "length", "<= 255"),
    ]
)

AUDIT_ORPHANS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, {_ID_COLUMNS[table]} AS row_id, '{_ID_COLUMNS[parent]}' AS column_name,
        {_ID_COLUMNS[parent]} AS missing_id
    FROM {table} WHERE missing_id NOT IN (SELECT {_ID_COLUMNS[parent]} FROM {parent})"""
    for table, parent in [
        ("cities", "states"),
        ("races", "cities"),
        ("races", "calendar_dates"),
        ("modalities", "races"),
        ("race_results", "races"),
        ("race_results", "modalities"),
        ("race_results", "categories"),
    ]
)

AUDIT_DERIVED_VALUES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, {_ID_COLUMNS[table]} AS row_id, '{column}' AS column_name,
        {column}::VARCHAR AS stored_value, ({expected})::VARCHAR AS expected_value
    FROM {table} t WHERE {column} <> ({expected})"""
    for table, column, expected in [
        ("races", "hash_slug", f"md5(lower({strip_sql('slug')}))"),
        ("calendar_dates", "cal_day", "day(cal_date)"),
        ("calendar_dates", "cal_month", "month(cal_date)"),
        ("calendar_dates", "cal_year", "year(cal_date)"),
        ("calendar_dates", "day_of_week", "isodow(cal_date)"),
        (
            "race_results",
            "race_id",
            "SELECT m.race_id FROM modalities m WHERE m.modality_id = t.modality_id",
        ),
    ]
)

AUDIT_PUBLISHED_TIMES = """
WITH timed AS (SELECT * FROM race_results WHERE finish_s > 0)
SELECT * FROM (
    SELECT result_id, modality_id, 'pace_s' AS column_name, pace_s AS published_s, finish_s // distance AS derived_s
    FROM timed JOIN modalities USING (modality_id) WHERE distance > 0
    UNION ALL
    SELECT result_id, modality_id, 'gap_s', gap_s, finish_s - min(finish_s) OVER (PARTITION BY modality_id) FROM timed
) WHERE abs(published_s - derived_s) > 1
"""

STALE_RACE_REPORT = f"""
WITH {CHECKED_RECORDS}, {ENRICHED_RACES},
newest AS (
    SELECT * FROM checked WHERE fault IS NULL
    QUALIFY row_number() OVER (PARTITION BY hash_slug ORDER BY scraped_at DESC, seq DESC) = 1
)
SELECT * FROM (
    SELECT race_id, unnest(['race_name', 'city_name', 'state_code', 'race_date']) AS field,
        unnest([s.race_name, s.city_name, s.state_code, s.race_date::VARCHAR]) AS stored_value,
        unnest([n.race_name, n.city_name, n.state_code, n.race_date::VARCHAR]) AS listed_value, seq
    FROM described s JOIN newest n USING (hash_slug)
) WHERE stored_value IS DISTINCT FROM listed_value
"""

RACE_LISTING_HISTORY = f"""
WITH {CHECKED_RECORDS},
marked AS (
    SELECT *, (race_name, city_name, state_code, race_date) IS DISTINCT FROM
        lag((race_name, city_name, state_code, race_date)) OVER (PARTITION BY hash_slug ORDER BY scraped_at, seq)
        AS is_change
    FROM checked WHERE fault IS NULL
),
numbered AS (
    SELECT *, (count(*) FILTER (is_change) OVER (PARTITION BY hash_slug ORDER BY scraped_at, seq))::INT AS version_no
    FROM marked
)
SELECT hash_slug, version_no, race_name, city_name, state_code, race_date, min(scraped_at) AS valid_from,
    lead(min(scraped_at)) OVER (PARTITION BY hash_slug ORDER BY version_no) AS valid_to, count(*) AS sightings
FROM numbered GROUP BY hash_slug, version_no, race_name, city_name, state_code, race_date
"""

FINISHER_TOTAL_CHECK = f"""
WITH {CHECKED_RECORDS}
SELECT seq, total_finishers, sum(finishers)::BIGINT AS distance_sum,
    (count(*) - count(finishers))::INT AS unknown_distances,
    CASE WHEN distance_sum > total_finishers THEN 'excess' WHEN unknown_distances > 0 THEN 'incomplete'
        ELSE 'shortfall' END AS verdict
FROM checked JOIN last_item USING (seq) WHERE fault IS NULL
GROUP BY seq, total_finishers HAVING distance_sum <> total_finishers
"""

FINISHER_RECONCILIATION = """
WITH stored AS (
    SELECT modality_id, count(*) AS n,
        count(DISTINCT (category_id, bib_number)) FILTER (bib_number IS NOT NULL) + n - count(bib_number) AS d
    FROM race_results GROUP BY modality_id
)
SELECT modality_id, finishers AS listed, coalesce(n, 0) AS result_rows, coalesce(d, 0) AS distinct_results,
    CASE WHEN race_id IS NULL THEN 'no_modality' WHEN n IS NULL THEN 'no_results' WHEN listed IS NULL THEN 'not_listed'
        WHEN d = listed THEN 'complete' WHEN d < listed THEN 'short' ELSE 'excess' END AS verdict
FROM modalities FULL JOIN stored USING (modality_id)
"""

REFRESH_FINISHERS = f"""
WITH {CHECKED_RECORDS},
listed AS (
    SELECT race_id, distance::SMALLINT AS distance, finishers::INT AS listed_finishers, seq
    FROM (SELECT hash_slug, max(seq) AS seq FROM checked WHERE fault IS NULL GROUP BY hash_slug)
        JOIN races USING (hash_slug) JOIN last_item USING (seq)
)
SELECT race_id, distance, CASE WHEN seq IS NULL THEN m.finishers ELSE listed_finishers END AS finishers,
    CASE WHEN modality_id IS NULL THEN 'added'
        WHEN seq IS NOT NULL AND listed_finishers IS DISTINCT FROM m.finishers THEN 'updated' ELSE 'kept' END AS change
FROM modalities m FULL JOIN listed USING (race_id, distance)
"""

ENRICH_HOLIDAYS = """
SELECT date_id, cal_date,
    d.is_holiday OR cal_date IN (SELECT holiday_date FROM holidays WHERE state_code IS NULL) AS is_holiday,
    NOT d.is_holiday AND cal_date IN (SELECT holiday_date FROM holidays WHERE state_code IS NULL) AS newly_flagged,
    (SELECT count(DISTINCT state_code) FROM holidays WHERE holiday_date = cal_date)::INT AS states_off
FROM calendar_dates d
"""

REMOVE_DOUBLE_RESULTS = """
SELECT r.result_id, kept_id,
    (r.race_id, r.overall_pos, r.athlete_name, r.team, r.pace_s, r.finish_s, r.gap_s) IS NOT DISTINCT FROM
    (k.race_id, k.overall_pos, k.athlete_name, k.team, k.pace_s, k.finish_s, k.gap_s) AS identical
FROM (
    SELECT *, min(result_id) OVER (PARTITION BY modality_id, category_id, bib_number) AS kept_id
    FROM race_results WHERE bib_number IS NOT NULL
) r JOIN race_results k ON k.result_id = kept_id
WHERE r.result_id <> kept_id
"""
