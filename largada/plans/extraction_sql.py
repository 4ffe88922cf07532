"""DuckDB reference SQL for the page queries. The card queries have none because SQL cannot parse nested HTML."""

from largada.plans.common_sql import HAS_MARKER

_PAGE_CTES = f"""
last_fetch AS (
    SELECT * FROM listing_pages QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY crawl_id, page_no)
),
numbered AS (
    SELECT crawl_id, unnest(range(count(*) + 3)) AS page_no FROM last_fetch GROUP BY crawl_id
),
bad_page AS (
    SELECT crawl_id, page_no, CASE WHEN fetch_id IS NULL THEN 'missing' WHEN http_status >= 400 THEN 'http_error'
        WHEN NOT {HAS_MARKER} THEN 'no_races' END AS reason
    FROM numbered LEFT JOIN last_fetch USING (crawl_id, page_no) WHERE reason IS NOT NULL
)"""

PAGE_WALK_BOUNDED = f"""
WITH {_PAGE_CTES}
SELECT crawl_id, least(min(page_no), 3) - 1 AS pages_read,
    CASE WHEN min(page_no) <= 2 THEN arg_min(reason, page_no) ELSE 'limit' END AS stop_reason,
    CASE WHEN min(page_no) <= 2 THEN min(page_no) END AS stop_page
FROM bad_page WHERE page_no >= 1 GROUP BY crawl_id
"""

PAGE_WALK_FULL = f"""
WITH {_PAGE_CTES},
stop AS (SELECT crawl_id, min(page_no) AS stop_page, arg_min(reason, page_no) AS stop_reason FROM bad_page GROUP BY 1)
SELECT *, stop_reason = 'http_error' AS aborted,
    (SELECT count(*) FROM last_fetch f WHERE f.crawl_id = stop.crawl_id AND page_no > stop_page) AS pages_ignored
FROM stop
"""

PAGES_TO_REFETCH = f"""
WITH {_PAGE_CTES}
SELECT crawl_id, lag(page_no, 1, -1) OVER (PARTITION BY crawl_id ORDER BY page_no) + 1 AS first_page,
    page_no - 1 AS last_page
FROM last_fetch WHERE page_no >= 0 AND coalesce(http_status, 200) < 400 AND {HAS_MARKER}
QUALIFY first_page <= last_page
UNION ALL
SELECT crawl_id, page_no, page_no FROM last_fetch failed WHERE http_status >= 400 AND page_no - 1 = (
    SELECT coalesce(max(page_no), -1) FROM last_fetch
    WHERE crawl_id = failed.crawl_id AND page_no >= 0 AND coalesce(http_status, 200) < 400 AND {HAS_MARKER})
"""

READ_PAGE_FILES = f"""
WITH {_PAGE_CTES}
SELECT crawl_id, page_no, length(html) AS n_chars, md5(html) AS html_md5, {HAS_MARKER} AS has_marker
FROM last_fetch WHERE coalesce(http_status, 200) < 400 AND html <> ''
"""
