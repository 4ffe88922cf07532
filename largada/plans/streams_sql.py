"""DuckDB SQL for the expected output of the streaming jobs after all input is processed."""

from largada.plans.common_sql import HAS_MARKER, TYPED_LINES
from largada.plans.race_loading_sql import RECORD_OUTCOME_CTES
from largada.plans.result_loading_sql import LINE_OUTCOME_CTES

STREAM_RECORD_LOAD = f"""
WITH {RECORD_OUTCOME_CTES}
SELECT make_timestamp(epoch_us(scraped_at))::DATE AS scrape_day, outcome, count(*) AS records
FROM decided GROUP BY ALL
"""

STREAM_RESULT_LOAD = f"""
WITH {LINE_OUTCOME_CTES}
SELECT modality_id, count(*) AS new_results, count(*) - count(bib_number) AS without_bib,
    min(finish_s) FILTER (finish_s > 0) AS best_new_s,
    count(*) + (SELECT count(*) FROM race_results r WHERE r.modality_id = l.modality_id) AS total_results
FROM decided_line l WHERE outcome = 'inserted' GROUP BY modality_id
"""

STREAM_LEADERBOARD = f"""
WITH {TYPED_LINES},
entrant AS (
    SELECT * FROM typed WHERE slug IS NOT NULL AND distance IS NOT NULL AND bib_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY slug, distance, bib_number ORDER BY scraped_at DESC, line_id DESC) = 1
)
SELECT slug, distance, (row_number() OVER (PARTITION BY slug, distance ORDER BY finish_s, line_id))::INT AS board_place,
    bib_number, athlete_name, finish_s, line_id
FROM entrant WHERE finish_s > 0 QUALIFY board_place <= 10
"""

STREAM_FETCH_HEALTH = f"""
SELECT to_timestamp((quarter - back) * 900) AS window_start, count(*) AS fetches,
    count(*) FILTER (http_status >= 400) AS errors,
    count(*) FILTER (coalesce(http_status, 200) < 400 AND NOT {HAS_MARKER}) AS no_races,
    errors / fetches AS error_rate
FROM (SELECT *, floor(epoch(fetched_at) / 900) AS quarter, unnest(range(4)) AS back FROM listing_pages)
GROUP BY window_start
"""

STREAM_FEED_SESSIONS = f"""
WITH {TYPED_LINES},
marked AS (
    SELECT *, epoch_us(scraped_at) - epoch_us(lag(scraped_at) OVER (PARTITION BY slug ORDER BY scraped_at))
        > 1800000000 AS follows_a_pause
    FROM typed WHERE slug IS NOT NULL
)
SELECT slug, min(scraped_at) AS first_at, max(scraped_at) AS last_at, count(*) AS line_count
FROM (SELECT *, count(*) FILTER (follows_a_pause) OVER (PARTITION BY slug ORDER BY scraped_at) AS pauses FROM marked)
GROUP BY slug, pauses
"""
