"""DuckDB SQL for the result-loading queries, limited to output that contains no newly generated IDs."""

from largada.plans.common_sql import TYPED_LINES
from largada.plans.race_loading_sql import RECORD_OUTCOME_CTES

# "decided_line" contains every parsed result line with its race, modality, validation error and outcome.
LINE_OUTCOME_CTES = f"""{TYPED_LINES},
checked_line AS (
    SELECT typed.*, races.race_id, modality_id, CASE
        WHEN races.race_id IS NULL THEN 'unknown_race'
        WHEN modality_id IS NULL THEN 'unknown_modality'
        WHEN category_name IS NULL OR length(category_name) > 20 THEN 'bad_category'
        WHEN overall_pos IS NULL OR overall_pos < 1 THEN 'bad_position'
        WHEN length(bib_number) > 20 THEN 'bad_bib'
        WHEN athlete_name IS NULL OR length(athlete_name) > 255 THEN 'bad_name'
        WHEN length(team) > 255 THEN 'bad_team'
        WHEN finish_s IS NULL THEN 'bad_time' END AS fault
    FROM typed LEFT JOIN races ON hash_slug = md5(typed.slug)
        LEFT JOIN modalities m ON m.race_id = races.race_id AND m.distance = typed.distance
),
decided_line AS (
    SELECT *, CASE
        WHEN fault IS NOT NULL THEN fault
        WHEN EXISTS (
            SELECT 1 FROM race_results r JOIN categories c USING (category_id)
            WHERE r.modality_id = l.modality_id AND c.category_name = l.category_name AND r.bib_number = l.bib_number
        ) OR EXISTS (
            SELECT 1 FROM checked_line e WHERE e.fault IS NULL AND e.line_id < l.line_id
                AND e.modality_id = l.modality_id AND e.category_name = l.category_name AND e.bib_number = l.bib_number
        ) THEN 'duplicate' ELSE 'inserted' END AS outcome
    FROM checked_line l
)"""

VALIDATE_RESULT_FEED = f"""
WITH {LINE_OUTCOME_CTES}
SELECT line_id, race_id, modality_id, category_name, bib_number, athlete_name, team, pace_s, finish_s, gap_s, fault
FROM checked_line
"""

LOAD_RESULTS = f"""
WITH {LINE_OUTCOME_CTES}
SELECT line_id, modality_id, bib_number, outcome FROM decided_line
"""

MERGED_CATEGORIES_WITHOUT_IDS = f"""
WITH {LINE_OUTCOME_CTES}
SELECT category_name, category_id IS NULL AS is_new, count(line_id) AS new_results
FROM categories FULL JOIN (FROM decided_line WHERE outcome = 'inserted') USING (category_name) GROUP BY ALL
"""

RETRY_WAITING_RESULTS = f"""
WITH waiting AS (
    WITH {LINE_OUTCOME_CTES} SELECT line_id FROM decided_line WHERE outcome IN ('unknown_race', 'unknown_modality')
),
added AS (
    WITH {RECORD_OUTCOME_CTES}
    SELECT hash_slug, distance,
        (SELECT max(race_id) FROM (SELECT race_id FROM races UNION SELECT race_id FROM modalities))
            + dense_rank() OVER (ORDER BY seq) AS race_id,
        (SELECT max(modality_id) FROM (SELECT modality_id FROM modalities UNION SELECT modality_id FROM race_results))
            + row_number() OVER (ORDER BY seq, distance) AS modality_id
    FROM inserted LEFT JOIN last_item USING (seq)
),
all_races AS (SELECT race_id, hash_slug FROM races UNION SELECT race_id, hash_slug FROM added),
all_modalities AS (
    SELECT modality_id, race_id, distance FROM modalities UNION SELECT modality_id, race_id, distance FROM added
)
SELECT line_id, distance, bib_number, outcome
FROM (WITH races AS (FROM all_races), modalities AS (FROM all_modalities), {LINE_OUTCOME_CTES} FROM decided_line)
    SEMI JOIN waiting USING (line_id)
"""

APPLY_RESULT_CORRECTIONS = f"""
WITH {LINE_OUTCOME_CTES},
counting AS (
    FROM checked_line JOIN categories USING (category_name) WHERE fault IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY modality_id, category_id, bib_number ORDER BY scraped_at DESC, line_id DESC) = 1
)
""" + " UNION ALL ".join(
    f"""
    SELECT result_id, '{field}' AS field, r.{field}::VARCHAR AS old_value, l.{field}::VARCHAR AS new_value, line_id
    FROM race_results r JOIN counting l USING (modality_id, category_id, bib_number)
    WHERE l.{field} IS NOT NULL AND l.{field} IS DISTINCT FROM r.{field}"""
    for field in ("overall_pos", "athlete_name", "team", "pace_s", "finish_s", "gap_s")
)
