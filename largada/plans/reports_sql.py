"""DuckDB SQL for the reports that produce exact results."""

from largada.plans.common_sql import (
    ENRICHED_RACES,
    NAMED_RESULTS,
    name_key_sql,
    strip_sql,
)

_TURNOUT_CTES = f"""{ENRICHED_RACES},
attended AS (
    SELECT *,
        (SELECT sum(finishers)::BIGINT FROM modalities m WHERE m.race_id = d.race_id AND finishers >= 0) AS turnout
    FROM described d
)"""

RACE_CATALOG = f"""
WITH {_TURNOUT_CTES}
SELECT race_id, slug, race_name, city_name, state_code, state_name, race_date, day_of_week, is_holiday,
    coalesce((SELECT list(struct_pack(distance, finishers) ORDER BY distance) FROM modalities m
        WHERE m.race_id = a.race_id), []) AS distances,
    turnout AS total_finishers
FROM attended a
"""

FINISHERS_ROLLUP = f"""
WITH {ENRICHED_RACES}
SELECT (3 - grouping(state_code) - grouping(month_start) - grouping(distance))::INT AS depth,
    state_code, month_start, distance, count(DISTINCT race_id) AS race_count, count(*) AS modality_count,
    (sum(finishers) FILTER (finishers >= 0))::BIGINT AS finishers
FROM modalities
    LEFT JOIN (SELECT *, date_trunc('month', race_date)::DATE AS month_start FROM described) USING (race_id)
GROUP BY ROLLUP (state_code, month_start, distance)
"""

PARTICIPATION_GROWTH = f"""
WITH {_TURNOUT_CTES},
city_year AS (
    SELECT city_id, race_year, state_code, count(*) AS race_count, coalesce(sum(turnout), 0)::BIGINT AS finishers
    FROM attended WHERE state_code IS NOT NULL AND race_year IS NOT NULL GROUP BY ALL
)
SELECT y.*, y.finishers / nullif(b.finishers, 0) AS growth,
    y.finishers / nullif(sum(y.finishers) OVER (PARTITION BY y.state_code, y.race_year), 0) AS state_share
FROM city_year y LEFT JOIN city_year b ON b.city_id = y.city_id AND b.race_year = y.race_year - 1
"""

CALENDAR_TURNOUT = f"""
WITH {_TURNOUT_CTES}
SELECT race_month, day_of_week, on_holiday, count(*) AS race_count, sum(turnout)::BIGINT AS finishers,
    avg(turnout) AS mean_turnout
FROM (
    SELECT month(race_date)::INT AS race_month, isodow(race_date)::INT AS day_of_week, turnout,
        is_holiday OR EXISTS (SELECT 1 FROM holidays h WHERE holiday_date = race_date
            AND (h.state_code IS NULL OR h.state_code = a.state_code)) AS on_holiday
    FROM attended a WHERE race_date IS NOT NULL
) GROUP BY ALL
"""

CALENDAR_CLASHES = """
WITH dated AS (SELECT race_id, city_id, cal_date FROM races JOIN calendar_dates USING (date_id)),
offer AS (SELECT * FROM dated JOIN modalities USING (race_id)),
rivalry AS (
    SELECT DISTINCT a.race_id, b.race_id AS rival_id, abs(a.cal_date - b.cal_date) AS days
    FROM offer a JOIN offer b USING (city_id, distance) WHERE a.race_id <> b.race_id AND days <= 7
)
SELECT race_id, count(rival_id) AS rivals, first(rival_id ORDER BY days, rival_id) AS nearest_race_id,
    min(days)::INT AS days_apart
FROM dated LEFT JOIN rivalry USING (race_id) GROUP BY race_id
"""

EXPORT_RESULTS = f"""
WITH {ENRICHED_RACES}
SELECT result_id, race_year, state_code, city_name, race_date, slug, distance, category_name,
    overall_pos, bib_number, athlete_name, team, finish_s
FROM race_results LEFT JOIN described USING (race_id) LEFT JOIN modalities USING (modality_id)
    LEFT JOIN categories USING (category_id)
"""

FILL_PACE_AND_GAP = """
SELECT result_id, coalesce(stored_pace, pace) AS pace_s, coalesce(stored_gap, gap) AS gap_s,
    stored_pace IS NULL AND pace IS NOT NULL AS pace_filled, stored_gap IS NULL AND gap IS NOT NULL AS gap_filled
FROM (
    SELECT result_id, pace_s AS stored_pace, gap_s AS stored_gap,
        CASE WHEN finish_s > 0 AND distance > 0 THEN finish_s // distance END AS pace,
        CASE WHEN finish_s > 0 THEN finish_s END
            - min(finish_s) FILTER (finish_s > 0) OVER (PARTITION BY modality_id) AS gap
    FROM race_results LEFT JOIN modalities USING (modality_id)
)
"""

RANK_AND_CHECK_POSITIONS = """
SELECT result_id, modality_id, rank() OVER by_time AS time_rank,
    rank() OVER (PARTITION BY modality_id, category_id ORDER BY finish_s) AS category_rank,
    count(*) OVER (PARTITION BY modality_id) AS field_size,
    overall_pos BETWEEN rank() OVER by_time AND count(*) OVER by_time AS position_ok
FROM race_results WHERE finish_s > 0 WINDOW by_time AS (PARTITION BY modality_id ORDER BY finish_s)
"""

CATEGORY_PODIUMS = """
SELECT modality_id, category_id,
    (row_number() OVER (PARTITION BY modality_id, category_id ORDER BY finish_s, overall_pos, result_id))::INT
        AS podium_place,
    category_name, result_id, athlete_name, finish_s
FROM (
    SELECT * FROM race_results WHERE finish_s > 0
    QUALIFY bib_number IS NULL OR result_id = min(result_id) OVER (PARTITION BY modality_id, category_id, bib_number)
) LEFT JOIN categories USING (category_id)
QUALIFY podium_place <= 3
"""

FINISH_TIME_PERCENTILES = """
SELECT distance, category_name, len(times) AS finishes, times[1] AS best_s, list_avg(times) AS mean_s,
    times[(finishes * 10 + 99) // 100] AS p10_s, times[(finishes * 50 + 99) // 100] AS p50_s,
    times[(finishes * 90 + 99) // 100] AS p90_s
FROM (
    SELECT distance, category_name, list(finish_s ORDER BY finish_s) AS times
    FROM race_results JOIN modalities USING (modality_id) JOIN categories USING (category_id)
    WHERE finish_s > 0 GROUP BY ALL
)
"""

SUSPECT_TIMES = """
WITH timed AS (SELECT * FROM race_results WHERE finish_s > 0),
centre AS (
    SELECT modality_id, list(finish_s ORDER BY finish_s)[(count(*) + 1) // 2] AS median_s
    FROM timed GROUP BY modality_id HAVING count(*) >= 10
),
deviating AS (SELECT *, abs(finish_s - median_s) AS deviation FROM timed JOIN centre USING (modality_id)),
spread AS (
    SELECT modality_id, list(deviation ORDER BY deviation)[(count(*) + 1) // 2] AS spread_s
    FROM deviating GROUP BY modality_id
)
SELECT result_id, modality_id, finish_s, median_s, spread_s,
    CASE WHEN finish_s < median_s THEN 'fast' ELSE 'slow' END AS direction
FROM deviating JOIN spread USING (modality_id) WHERE spread_s > 0 AND deviation > 5 * spread_s::HUGEINT
"""

TEAM_STANDINGS = f"""
WITH {ENRICHED_RACES}
SELECT *, rank() OVER (PARTITION BY race_year ORDER BY podiums DESC, finishes DESC) AS team_rank
FROM (
    SELECT race_year, {name_key_sql("team")} AS team_key, count(*) AS finishes,
        count(DISTINCT nullif({name_key_sql("athlete_name")}, '')) AS athletes, count(DISTINCT race_id) AS race_count,
        count(*) FILTER (overall_pos BETWEEN 1 AND 3) AS podiums
    FROM race_results JOIN described USING (race_id)
    WHERE race_year IS NOT NULL AND team_key NOT IN ('', 'avulso') GROUP BY ALL
)
"""

PERSONAL_BESTS = f"""
WITH {ENRICHED_RACES}, {NAMED_RESULTS},
daily AS (
    SELECT athlete, distance, race_date, result_id, finish_s
    FROM named JOIN described USING (race_id) JOIN modalities USING (modality_id)
    WHERE finish_s > 0 AND race_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY athlete, distance, race_date ORDER BY finish_s, result_id) = 1
)
SELECT *, lag(finish_s) OVER career - finish_s AS improvement_s,
    (race_date - lag(race_date) OVER career)::INT AS days_since
FROM daily d
WHERE NOT EXISTS (SELECT 1 FROM daily e WHERE e.athlete = d.athlete AND e.distance = d.distance
    AND e.race_date < d.race_date AND e.finish_s <= d.finish_s)
WINDOW career AS (PARTITION BY athlete, distance ORDER BY race_date)
"""

COURSE_RECORDS = f"""
WITH {ENRICHED_RACES},
daily AS (
    SELECT left(key, -5) AS series, distance, category_name[1] AS sex, race_date, result_id, athlete_name, finish_s
    FROM race_results JOIN (SELECT *, lower({strip_sql("slug")}) AS key FROM described) USING (race_id)
        JOIN modalities USING (modality_id) JOIN categories USING (category_id)
    WHERE distance > 0 AND finish_s >= distance::BIGINT * CASE WHEN distance < 3 THEN 130 ELSE 150 END
        AND race_date IS NOT NULL AND regexp_matches(key, '-[0-9]{{4}}$')
        AND regexp_full_match(category_name, '[MF][0-9]{{4}}')
    QUALIFY row_number() OVER (PARTITION BY series, distance, sex, race_date ORDER BY finish_s, result_id) = 1
)
SELECT *, lag(finish_s) OVER history - finish_s AS improvement_s,
    (race_date - lag(race_date) OVER history)::INT AS days_since
FROM daily d
WHERE NOT EXISTS (SELECT 1 FROM daily e WHERE e.series = d.series AND e.distance = d.distance AND e.sex = d.sex
    AND e.race_date < d.race_date AND e.finish_s <= d.finish_s)
WINDOW history AS (PARTITION BY series, distance, sex ORDER BY race_date)
"""

ATHLETE_RETENTION = f"""
WITH {ENRICHED_RACES}, {NAMED_RESULTS},
active AS (
    SELECT DISTINCT athlete, race_year, min(race_year) OVER (PARTITION BY athlete) AS cohort_year
    FROM named JOIN described USING (race_id) WHERE race_year IS NOT NULL
),
cohort AS (SELECT cohort_year, count(DISTINCT athlete) AS cohort_size FROM active GROUP BY cohort_year)
SELECT cohort_year, race_year, count(*) AS active_athletes, cohort_size, count(*) / cohort_size AS retention
FROM active JOIN cohort USING (cohort_year) GROUP BY cohort_year, race_year, cohort_size
"""

EDITION_RETURN_RATE = f"""
WITH {NAMED_RESULTS},
entrant AS (
    SELECT DISTINCT left(key, -5) AS series, right(key, 4)::INT AS edition_year, athlete
    FROM named JOIN (SELECT race_id, lower({strip_sql("slug")}) AS key FROM races) USING (race_id)
    WHERE regexp_matches(key, '-[0-9]{{4}}$')
),
edition AS (
    SELECT series, edition_year, lag(edition_year) OVER by_year AS previous_year, count(*) AS athletes,
        lag(count(*)) OVER by_year AS previous_athletes
    FROM entrant GROUP BY series, edition_year WINDOW by_year AS (PARTITION BY series ORDER BY edition_year)
)
SELECT *, returned / previous_athletes AS return_rate
FROM (
    SELECT *, (SELECT count(*) FROM entrant a JOIN entrant b USING (series, athlete)
        WHERE a.series = e.series AND a.edition_year = e.edition_year AND b.edition_year = e.previous_year) AS returned
    FROM edition e WHERE previous_year IS NOT NULL
)
"""
