"""Pieces shared by the ``*_sql`` modules.

Those state in plain DuckDB SQL what the queries beside them return, with no regard for scale. They expect
the tables as views under their own names. The tests compare each query with its statement.
"""

_WHITE_SPACE = r"[\t-\r\x1c-\x1f\x85\p{Z}]"


def strip_sql(text: str) -> str:
    return f"regexp_replace({text}, '^{_WHITE_SPACE}+|{_WHITE_SPACE}+$', '', 'g')"


def name_key_sql(text: str) -> str:
    return f"lower(regexp_replace({strip_sql(text)}, '{_WHITE_SPACE}+', ' ', 'g'))"


def parse_seconds_sql(text: str) -> str:
    return f"""CASE WHEN regexp_full_match({strip_sql(text)}, '[+]?[0-9]{{1,3}}(:[0-5][0-9]){{1,2}}')
        THEN list_reduce(string_split({strip_sql(text)}, ':')::BIGINT[], lambda a, b: a * 60 + b) END"""


HAS_MARKER = """coalesce(contains(html, 'href="/evento/'), false)"""

# DuckDB upper-cases letter by letter, whereas Unicode turns the sharp s into two.
_STATE_CODE = f"upper(replace({strip_sql('r.state_code')}, 'ß', 'SS'))"

# "checked" has the race records in stored form with their fault; "item" has their usable distances.
CHECKED_RECORDS = f"""
item AS (
    SELECT seq, item_no, try_cast({strip_sql("entry.km")} AS BIGINT) AS distance, entry.finishers AS finishers
    FROM (SELECT seq, unnest(distances) AS entry, generate_subscripts(distances, 1) AS item_no FROM race_records)
    WHERE regexp_full_match({strip_sql("entry.km")}, '[+-]?[0-9]+')
),
last_item AS (
    SELECT seq, distance, finishers, count(*) OVER (PARTITION BY seq, distance) AS items
    FROM item QUALIFY item_no = max(item_no) OVER (PARTITION BY seq, distance)
),
normalized AS (
    SELECT seq, batch_id, scraped_at, total_finishers, race_year, race_month, race_day,
        coalesce({strip_sql("r.slug")}, '') AS slug,
        md5(lower(coalesce({strip_sql("r.slug")}, ''))) AS hash_slug,
        coalesce({strip_sql("r.race_name")}, '') AS race_name,
        coalesce(nullif({strip_sql("r.city_name")}, ''), 'Não informado') AS city_name,
        CASE WHEN length({_STATE_CODE}) = 2 THEN {_STATE_CODE} ELSE 'NI' END AS state_code,
        CASE WHEN race_year BETWEEN 1 AND 9999 THEN try(make_date(race_year, race_month, race_day)) END AS race_date
    FROM race_records r
),
checked AS (
    SELECT *, CASE
        WHEN slug = '' THEN 'missing_slug'
        WHEN length(city_name) > 150 THEN 'city_too_long'
        WHEN race_year IS NULL OR race_month IS NULL OR race_day IS NULL THEN 'date_incomplete'
        WHEN race_date IS NULL THEN 'date_invalid'
        WHEN length(slug) > 255 OR length(race_name) > 255 THEN 'text_too_long'
        WHEN seq IN (SELECT seq FROM item WHERE coalesce(distance, 0) NOT BETWEEN 1 AND 32767) THEN 'distance_check'
        WHEN seq IN (SELECT seq FROM item WHERE finishers NOT BETWEEN 0 AND 2147483647) THEN 'finishers_check'
        WHEN contains(slug || race_name || city_name || state_code, chr(0)) THEN 'nul_character'
        END AS fault
    FROM normalized
)"""

# "typed" has one row per finisher line, with stripped texts and times in seconds.
TYPED_LINES = f"""
typed AS (
    SELECT DISTINCT line_id, scraped_at, distance, overall_pos,
        lower(nullif({strip_sql("f.slug")}, '')) AS slug,
        nullif({strip_sql("f.category_name")}, '') AS category_name,
        nullif({strip_sql("f.bib_number")}, '') AS bib_number,
        nullif({strip_sql("f.athlete_name")}, '') AS athlete_name,
        nullif({strip_sql("f.team")}, '') AS team,
        {parse_seconds_sql("pace_text")} AS pace_s, {parse_seconds_sql("finish_text")} AS finish_s, {parse_seconds_sql("gap_text")} AS gap_s
    FROM result_feed f
)"""

# "described" has every race with whatever its ids lead to.
ENRICHED_RACES = """
described AS (
    SELECT races.*, city_name, state_code, state_name, cal_date AS race_date, year(cal_date)::INT AS race_year,
        day_of_week, is_holiday
    FROM races LEFT JOIN cities USING (city_id) LEFT JOIN states USING (state_id)
        LEFT JOIN calendar_dates USING (date_id)
)"""

# "named" has the results that name an athlete.
NAMED_RESULTS = f"""
named AS (SELECT *, {name_key_sql("athlete_name")} AS athlete FROM race_results WHERE athlete <> '')"""
