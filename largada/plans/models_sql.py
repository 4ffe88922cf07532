"""DuckDB reference SQL for the matching and rating queries. Forecasts are evaluated on accuracy instead."""

from largada.plans.common_sql import NAMED_RESULTS, name_key_sql

NEAR_DUPLICATE_RACES = f"""
WITH cleaned AS (SELECT race_id, date_id, {name_key_sql("race_name")} AS name FROM races WHERE length(name) >= 3),
split AS (
    SELECT *, list_distinct(list_transform(range(1, length(name) - 1), lambda i: substr(name, i, 3))) AS grams
    FROM cleaned
)
SELECT a.race_id, b.race_id AS other_race_id,
    len(list_intersect(a.grams, b.grams)) / len(list_distinct(a.grams || b.grams)) AS similarity
FROM split a JOIN split b USING (date_id) WHERE a.race_id < b.race_id AND similarity >= 0.7
"""

CITY_SPELLING_VARIANTS = f"""
SELECT city_id, city_name, race_count, first(city_id) OVER busiest AS main_city_id,
    first(city_name) OVER busiest AS main_city_name
FROM (SELECT *, (SELECT count(*) FROM races r WHERE r.city_id = c.city_id) AS race_count FROM cities c)
WINDOW busiest AS (PARTITION BY state_id, strip_accents({name_key_sql("city_name")}) ORDER BY race_count DESC, city_id)
QUALIFY city_id <> main_city_id
"""

# Two names are within edit distance 1 if they share a prefix and suffix around a gap of at most one character.
ATHLETE_NAME_CLUSTERS = f"""
WITH RECURSIVE {NAMED_RESULTS},
counted AS (SELECT athlete, strip_accents(athlete) AS folded, count(*) AS finishes FROM named GROUP BY athlete),
around_gap AS (
    SELECT folded, left(folded, cut) AS head, unnest([substr(folded, cut + 1), substr(folded, cut + 2)]) AS tail
    FROM (SELECT DISTINCT folded, unnest(range(length(folded) + 1)) AS cut FROM counted)
),
link AS (SELECT DISTINCT a.folded, b.folded AS other FROM around_gap a JOIN around_gap b USING (head, tail)),
reached AS (
    SELECT folded AS origin, folded FROM counted
    UNION SELECT origin, other FROM reached JOIN link USING (folded)
)
SELECT athlete, finishes, first(athlete) OVER (PARTITION BY root ORDER BY finishes DESC, athlete) AS cluster_name,
    count(*) OVER (PARTITION BY root) AS cluster_size
FROM counted JOIN (SELECT folded, min(origin) AS root FROM reached GROUP BY folded) USING (folded)
"""

COURSE_DIFFICULTY = f"""
WITH RECURSIVE {NAMED_RESULTS},
run AS (
    SELECT athlete, modality_id, ln(finish_s / distance) AS y
    FROM named JOIN modalities USING (modality_id) WHERE finish_s > 0 AND distance > 0
),
fitted AS (
    SELECT 0 AS step, modality_id, count(*) AS finishes, 0::DOUBLE AS effect FROM run GROUP BY modality_id
    UNION ALL
    SELECT step + 1, modality_id, count(*), avg(y - ability)
    FROM (
        SELECT *, avg(y - effect) OVER (PARTITION BY athlete) AS ability
        FROM run JOIN fitted USING (modality_id) WHERE step < 10
    ) GROUP BY step, modality_id
)
SELECT modality_id, finishes, exp(effect) AS difficulty FROM fitted WHERE step = 10
"""

ATHLETE_STRENGTH_RANK = f"""
WITH RECURSIVE {NAMED_RESULTS},
placed AS (
    SELECT athlete, lag(athlete) OVER (PARTITION BY modality_id ORDER BY finish_s, result_id) AS ahead
    FROM named WHERE finish_s > 0
),
edge AS (SELECT *, count(*) OVER (PARTITION BY athlete) AS degree FROM placed WHERE athlete <> ahead),
ranked AS (
    SELECT 0 AS step, athlete, count(*) AS finishes, 1::DOUBLE AS strength FROM placed GROUP BY athlete
    UNION ALL
    SELECT step + 1, athlete, finishes, 0.15 + 0.85 * (coalesce(received, 0)
        + avg(CASE WHEN athlete IN (SELECT athlete FROM edge) THEN 0 ELSE strength END) OVER ())
    FROM ranked LEFT JOIN (
        SELECT ahead, sum(strength / degree) AS received FROM ranked JOIN edge USING (athlete) GROUP BY ahead
    ) ON ahead = athlete
    WHERE step < 20
)
SELECT athlete, finishes, strength FROM ranked WHERE step = 20
"""
