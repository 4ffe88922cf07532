"""DuckDB SQL for the race-loading queries whose output contains no newly generated IDs.

These statements assume that no existing state uses the fallback name.
"""

from largada.plans.common_sql import CHECKED_RECORDS, name_key_sql, strip_sql

# "decided" contains every validated record with its outcome; "inserted" contains those inserted as races.
RECORD_OUTCOME_CTES = f"""{CHECKED_RECORDS},
candidate AS (
    SELECT *, state_code IN (SELECT state_code FROM state_names) AS is_known
    FROM checked WHERE fault IS NULL AND hash_slug NOT IN (SELECT hash_slug FROM races)
),
name_owner AS (
    SELECT seq, state_code FROM (SELECT * FROM candidate QUALIFY seq = min(seq) OVER (PARTITION BY hash_slug))
    WHERE NOT is_known ORDER BY seq LIMIT 1
),
inserted AS (
    SELECT * FROM candidate WHERE is_known OR state_code = (SELECT state_code FROM name_owner)
    QUALIFY seq = min(seq) OVER (PARTITION BY hash_slug)
),
decided AS (
    SELECT c.*, CASE
        WHEN c.slug = '' THEN 'missing_slug'
        WHEN c.hash_slug IN (SELECT hash_slug FROM races) OR i.seq < c.seq THEN 'duplicate'
        WHEN c.state_code NOT IN (SELECT state_code FROM state_names) AND c.seq > (SELECT seq FROM name_owner)
            AND c.state_code <> (SELECT state_code FROM name_owner) THEN 'state_name_conflict'
        ELSE coalesce(c.fault, 'inserted') END AS outcome
    FROM checked c LEFT JOIN inserted i USING (hash_slug)
)"""

BOOTSTRAP_STORE = """
SELECT table_name, table_name IN ('categories', 'race_results') AS created,
    string_agg(column_name, ',' ORDER BY ordinal_position) AS column_names, row_count
FROM (
    SELECT 'states' AS table_name, count(*) AS row_count FROM states
    UNION ALL SELECT 'cities', count(*) FROM cities
    UNION ALL SELECT 'calendar_dates', count(*) FROM calendar_dates
    UNION ALL SELECT 'races', count(*) FROM races
    UNION ALL SELECT 'modalities', count(*) FROM modalities
    UNION ALL VALUES ('categories', 0), ('race_results', 0)
) JOIN information_schema.columns USING (table_name)
GROUP BY table_name, row_count
"""

NORMALIZE_RECORDS = f"""
WITH {CHECKED_RECORDS}
SELECT seq, slug, hash_slug, race_name, state_code, coalesce(state_name, 'Não informado') AS state_name,
    city_name, race_date, isodow(race_date)::SMALLINT AS day_of_week
FROM normalized LEFT JOIN state_names USING (state_code)
"""

VALIDATE_RECORDS = f"""
WITH {CHECKED_RECORDS}
SELECT seq, fault, count(item_no)::INT AS usable_items FROM checked LEFT JOIN item USING (seq) GROUP BY ALL
"""

LOAD_RACE_RECORDS = f"""
WITH {RECORD_OUTCOME_CTES}
SELECT seq, CASE WHEN slug <> '' THEN hash_slug END AS hash_slug, outcome FROM decided
"""

LOAD_ANY_STATE_CODE = f"""
WITH {CHECKED_RECORDS},
judged AS (
    SELECT state_code, fault, slug <> '' AND (
        hash_slug IN (SELECT hash_slug FROM races)
        OR coalesce(min(seq) FILTER (fault IS NULL) OVER (PARTITION BY hash_slug) < seq, false)) AS is_duplicate
    FROM checked
)
SELECT state_code, count(*) FILTER (fault IS NULL AND NOT is_duplicate) AS inserted,
    count(*) FILTER (is_duplicate) AS duplicates,
    count(*) FILTER (fault IS NOT NULL AND NOT is_duplicate) AS rejected
FROM judged GROUP BY state_code
"""

INITIAL_LOAD = f"""
WITH races AS (SELECT '' AS hash_slug WHERE false), {RECORD_OUTCOME_CTES}
SELECT batch_id, count(*) FILTER (outcome = 'inserted') AS inserted,
    count(*) FILTER (outcome <> 'inserted') AS skipped,
    count(*) FILTER (seq IN (SELECT min(seq) FROM inserted GROUP BY state_code)) AS new_states,
    count(*) FILTER (seq IN (SELECT min(seq) FROM inserted GROUP BY state_code, city_name)) AS new_cities,
    count(*) FILTER (seq IN (SELECT min(seq) FROM inserted GROUP BY race_date)) AS new_dates,
    coalesce(sum(distances) FILTER (outcome = 'inserted'), 0)::BIGINT AS new_modalities
FROM decided LEFT JOIN (SELECT seq, count(*) AS distances FROM last_item GROUP BY seq) USING (seq)
GROUP BY batch_id
"""

RESUME_STOPPED_LOAD = f"""
WITH {RECORD_OUTCOME_CTES},
stages AS (
    SELECT unnest(['first', 'stopped']) AS stage, (min(seq) + max(seq)) >> 1 AS last_seq FROM race_records
    UNION ALL SELECT unnest(['resumed', 'repeated']), max(seq) FROM race_records
),
stored_city AS (SELECT city_name, state_code FROM cities JOIN states USING (state_id)),
added AS (
    SELECT 'states' AS table_name, min(seq) AS seq FROM inserted ANTI JOIN states USING (state_code)
        GROUP BY state_code
    UNION ALL SELECT 'cities', min(seq) FROM inserted ANTI JOIN stored_city USING (city_name, state_code)
        GROUP BY city_name, state_code
    UNION ALL SELECT 'calendar_dates', min(seq) FROM inserted ANTI JOIN calendar_dates ON race_date = cal_date
        GROUP BY race_date
    UNION ALL SELECT 'races', seq FROM inserted
    UNION ALL SELECT 'modalities', seq FROM inserted JOIN last_item USING (seq)
),
given AS (
    SELECT 'states' AS table_name, count(*) AS size FROM states
    UNION ALL SELECT 'cities', count(*) FROM cities
    UNION ALL SELECT 'calendar_dates', count(*) FROM calendar_dates
    UNION ALL SELECT 'races', count(*) FROM races
    UNION ALL SELECT 'modalities', count(*) FROM modalities
)
SELECT stage, table_name,
    size + (SELECT count(*) FROM added WHERE added.table_name = given.table_name AND seq <= last_seq) AS row_count
FROM stages, given
"""

UPSERT_MODALITIES = f"""
WITH {RECORD_OUTCOME_CTES}
SELECT hash_slug, distance::SMALLINT AS distance, finishers::INT AS finishers, items::INT AS items
FROM inserted JOIN last_item USING (seq)
"""

NEVER_LOADED_RACES = f"""
WITH {RECORD_OUTCOME_CTES}
SELECT hash_slug, arg_max(slug, seq) AS slug, count(*) AS attempts, min(seq) AS first_seq, max(seq) AS last_seq,
    string_agg(DISTINCT outcome, ',' ORDER BY outcome) AS reasons
FROM decided ANTI JOIN races USING (hash_slug) ANTI JOIN inserted USING (hash_slug)
WHERE outcome <> 'missing_slug' GROUP BY hash_slug
"""

TRACE_FALLBACKS = f"""
WITH {RECORD_OUTCOME_CTES},
placed AS (
    SELECT r.*, hash_slug, outcome FROM race_records r JOIN decided USING (seq)
    WHERE outcome NOT IN ('missing_slug', 'duplicate')
)
SELECT seq, 'state_code' AS field, state_code AS raw_value, 'NI' AS used_value, hash_slug, outcome
FROM placed WHERE state_code IS NULL OR length(replace({strip_sql("state_code")}, 'ß', 'SS')) <> 2
UNION ALL
SELECT seq, 'city_name', city_name, 'Não informado', hash_slug, outcome
FROM placed WHERE coalesce({strip_sql("city_name")}, '') = '' AND outcome <> 'state_name_conflict'
"""

MERGE_CITY_VARIANTS = f"""
WITH {RECORD_OUTCOME_CTES},
counted AS (
    SELECT *, strip_accents({name_key_sql("city_name")}) AS folded,
        (SELECT count(*) FROM races r WHERE r.city_id = c.city_id) AS race_count
    FROM cities c LEFT JOIN states USING (state_id)
),
city AS (
    SELECT *, first(city_id) OVER busiest AS main_id, first(city_name) OVER busiest AS main_name FROM counted
    WINDOW busiest AS (PARTITION BY state_id, folded ORDER BY race_count DESC, city_id)
),
added AS (
    SELECT *, first(city_name) OVER (PARTITION BY state_code, folded ORDER BY seq) AS first_name
    FROM (SELECT *, strip_accents({name_key_sql("city_name")}) AS folded FROM inserted)
        LEFT JOIN (SELECT DISTINCT state_code, folded, main_name FROM city) USING (state_code, folded)
)
SELECT hash_slug, main_name AS city_name, state_code, city.city_name AS listed_city_name,
    CASE WHEN main_id <> city_id THEN 'moved' ELSE 'kept' END AS change
FROM races LEFT JOIN city USING (city_id)
UNION ALL
SELECT hash_slug, coalesce(main_name, first_name), state_code, city_name,
    CASE WHEN coalesce(main_name, first_name) = city_name THEN 'loaded' ELSE 'redirected' END
FROM added
"""
