"""Synthetic test data, including deliberately malformed markup and corrupted text."""

import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from largada.functions.places import BRAZILIAN_STATES
from largada.schema import SCHEMAS
from tests.slow_load import compute_slug_hash

START_TIME = datetime(2026, 1, 5, 23, tzinfo=UTC)


def make_arrow_table(table_name, rows):
    """Build an Arrow table with the named table's schema from dicts or from tuples in column order."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    return pa.Table.from_pylist(
        [r if isinstance(r, dict) else dict(zip(schema.names, r)) for r in rows], schema
    )


def make_df(spark, table_name, rows):
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_tables(data_dir, **tables) -> str:
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), Path(data_dir) / f"{name}.parquet")
    return str(data_dir)


def make_record(seq, slug, state_code="SP", distances=(("5", 10),), **overrides):
    return {
        "seq": seq,
        "batch_id": 1,
        "scraped_at": START_TIME + timedelta(minutes=seq),
        "url": "https://corridas.example/evento/",
        "slug": slug,
        "race_name": "Corrida",
        "race_year": 2024,
        "race_month": 1,
        "race_day": 1,
        "city_name": "Campinas",
        "state_code": state_code,
        "total_finishers": None,
        "distances": distances
        and [item and {"km": item[0], "finishers": item[1]} for item in distances],
    } | overrides


def line(line_id, bib_number, finish_text="25:00", **overrides):
    return {
        "line_id": line_id,
        "scraped_at": START_TIME + timedelta(minutes=line_id),
        "slug": "volta-2024",
        "distance": 5,
        "category_name": "M3039",
        "overall_pos": 1,
        "bib_number": bib_number,
        "athlete_name": f"Atleta {bib_number}",
        "finish_text": finish_text,
    } | overrides


def card(
    slug,
    place="Campinas - SP | 1.234 concluintes",
    day=7,
    distance="5K | 300 concluintes",
):
    return (
        f'<a href="/evento/{slug}/"><div class="card-header"><span>2024</span></div><div class="card-body">'
        f'<span class="fw-bold fs-5">{day}</span><span class="fw-bold fs-6">FEV</span><h2 class="h5">{slug}</h2>'
        f'<p class="h6 mb-1 small">{place}</p><div class="kms">{distance}</div></div></a>'
    )


def page(fetch_id, html, crawl_id=1, page_no=None, http_status=200):
    return {
        "fetch_id": fetch_id,
        "crawl_id": crawl_id,
        "page_no": fetch_id if page_no is None else page_no,
        "url": "https://corridas.example/lista",
        "http_status": http_status,
        "fetched_at": START_TIME + timedelta(minutes=5 * fetch_id),
        "html": html,
    }


def generate_tag_soup(rng, num_fragments=60):
    """Generate malformed HTML from a random sequence of tags and text fragments."""
    fragments = [
        *(
            f'<a href="/evento/{slug}">'
            for slug in ("a/", "b", "c/../a/", "d?x=1&amp;y=2#z", "", "./e/", "é")
        ),
        *(
            "<A class=card HREF=/evento/f/>",
            "<a title='1 > 0' href='#' href = '/evento/g'>",
            "<a>",
            "</a>",
            "</A >",
        ),
        *('<a href="/Evento/h">', '<a href="/evento/i"/>', '<a href="&#47;evento/j">'),
        *(
            '<div class="card-header">',
            '<div class="x card-body">',
            '<div class="kms">',
            "<div class=kms>",
        ),
        *(
            "<div>",
            "</div>",
            "</div>",
            '<div class="kms"/>',
            "<span>",
            "</span>",
            "</span>",
            "<b>",
            "</b>",
            "</i>",
        ),
        *(
            '<span class="fs-5  fw-bold">',
            '<span class="fw-bold fs-6 card-header">',
            "<br>",
            "</br>",
            "<img src=x>",
        ),
        *(
            '<h2 class="h5 h6">',
            '<h2 class="h6">',
            "<h2>",
            "</h2>",
            '<p class="small h6 mb-1">',
            "<p>",
            "</p>",
        ),
        *(
            '<!-- <a href="/evento/k"> -->',
            "<script>x = '<a href=\"/evento/l\"></div>'</script>",
            "<style>a{}</style>",
        ),
        *(
            "20",
            "24",
            " 7 ",
            "-3",
            "+",
            "FEV",
            "set",
            "\n",
            "&nbsp;",
            "&amp;nbsp;",
            "1 < 2",
            "São&#32;Paulo",
            "\x1f",
        ),
        *(
            "Rio - RJ",
            "Mogi-Guaçu -SPX",
            " | 1.234 concluintes",
            "|...concluintes",
            " 5K ",
            "21.1k",
            "10 km",
        ),
    ]
    return "".join(rng.choices(fragments, k=num_fragments)) + " "


def choose_with_edge_cases(rng, typical_values, *edge_cases):
    return rng.choice(edge_cases) if rng.random() < 0.12 else rng.choice(typical_values)


def generate_records(rng, num_records, slugs):
    def generate_distance():
        km = choose_with_edge_cases(
            rng,
            ["5", "05", "+5", "10", " 21\xa0"],
            None,
            "",
            "5k",
            "2.5",
            "0",
            "-1",
            "32768",
            "9" * 22,
        )
        return choose_with_edge_cases(
            rng,
            [
                (
                    km,
                    choose_with_edge_cases(
                        rng, [None, 0, 7, 30, 30], -1, 2**31 - 1, 2**31
                    ),
                )
            ],
            None,
        )

    return [
        make_record(
            seq,
            choose_with_edge_cases(
                rng, slugs, None, " ", f"\xa0{slugs[0].upper()}\x1f", "s" * 256, "nul\0"
            ),
            choose_with_edge_cases(
                rng, ["SP", "rj ", "AC", "XX", "yy"], None, "Sul", "NI", "VT", "ß"
            ),
            rng.choice(
                [
                    None,
                    [],
                    *([generate_distance() for _ in range(n)] for n in (1, 2, 3)),
                ]
            ),
            batch_id=rng.randrange(4),
            scraped_at=START_TIME + timedelta(minutes=20 * rng.randrange(12)),
            race_name=choose_with_edge_cases(
                rng, ["Volta", " Volta", "Circuito"], None, "n" * 255, "n" * 256
            ),
            race_year=choose_with_edge_cases(
                rng, [2023, 2024], None, 0, 1, 1582, 9999, 10_000
            ),
            race_month=choose_with_edge_cases(rng, [2, 10], None, 0, 12, 13),
            race_day=choose_with_edge_cases(
                rng, [1, 10, 28, 29], None, 0, 31, -(2**31)
            ),
            city_name=choose_with_edge_cases(
                rng,
                ["Campinas", "campinas", "Niterói "],
                None,
                "",
                "c" * 150,
                "c" * 151,
            ),
            total_finishers=rng.choice([None, 7, 30, 37]),
        )
        for seq in sorted(rng.sample(range(-num_records, 2 * num_records), num_records))
    ]


def generate_edge_case_tables(seed=1):
    """Generate small tables with duplicate keys, tied times, dangling foreign keys and boundary values."""
    rng = random.Random(seed)
    dates = [
        date(year, 2, 1) + timedelta(offset)
        for year in (2021, 2023, 2024)
        for offset in (0, 1, 7, 8, 9, 27)
    ]
    slugs = [
        f"{name}-{year}"
        for name in "volta Meia noturna são-joão".split()
        for year in range(2010, 2025)
    ]
    slugs += ["sem-ano", "volta-20245", "-2024", "-2023", "volta-2024-2"]
    athlete_names = [
        "Ana Lima",
        " ANA  LIMA",
        "Ana Limá",
        "Ana Lima\N{COMBINING ACUTE ACCENT}",
        "Ana Lia",
        "Ana Li",
    ]
    athlete_names += ["Aba Li", "José", "Jose", "Zé"]
    athlete_names += [
        f"{first} {last}"
        for first in ("Bruno", "Carla", "Diego")
        for last in ("Reis", "Melo", "Costa")
    ]
    race_names = [
        "Corrida do Farol 2024",
        "corrida  do FAROL 2024",
        "Corrida do Faról 2024",
        "Corrida do Farol",
    ]
    teams = ["Equipe Sol", " equipe\xa0 SOL", "Equipe Sól", "Clube", "AVULSO", None]
    modalities = [
        (race_id, distance)
        for race_id in range(1, len(slugs) + 3)
        for distance in rng.sample(
            [0, 3, 5, 8, 10, 15, 21, 42, 50, -1], rng.choice([0, 1, 1, 2, 3, 4, 7, 9])
        )
    ]
    active_modality_indices = [*rng.sample(range(len(modalities)), 25), *[0] * 12]

    def generate_result(result_id):
        index = rng.choice(active_modality_indices)
        return (
            *(
                result_id,
                choose_with_edge_cases(rng, [modalities[index][0]], 2, 900),
                choose_with_edge_cases(rng, [index + 1], 901),
            ),
            *(
                choose_with_edge_cases(rng, [1, 2, 3, 4], 5, 902),
                choose_with_edge_cases(rng, range(1, 12), 0, -1),
            ),
            choose_with_edge_cases(
                rng, ["1", "2", "3", "4", "007", None], "", " ", "b" * 21
            ),
            choose_with_edge_cases(
                rng, athlete_names, "", "\N{EM SPACE}", "x", "🏃", "n" * 256
            ),
            choose_with_edge_cases(rng, teams, "", " ", "t" * 256),
            *(
                rng.choice([None, 300]),
                choose_with_edge_cases(
                    rng, range(1500, 1530), 0, -5, 200, 9000, 10**12
                ),
                rng.choice([None, 9]),
            ),
        )

    def generate_feed_line(line_id):
        race_id, distance = modalities[rng.choice(active_modality_indices)]
        return line(
            line_id,
            choose_with_edge_cases(
                rng, [*map(str, range(1, 25)), " 1 ", "007", None], "", "b" * 21
            ),
            choose_with_edge_cases(
                rng,
                ["25:00", "25:01", " 1:02:03\n", "+999:59"],
                None,
                "DNF",
                "0:00",
                "5:60",
                "1000:00",
                "1:2:3",
            ),
            scraped_at=START_TIME
            + timedelta(
                minutes=15 * rng.randrange(40), microseconds=rng.choice([0, 0, 1])
            ),
            slug=choose_with_edge_cases(
                rng,
                [slugs[(race_id - 1) % len(slugs)]],
                None,
                " ",
                "nenhuma",
                f" {slugs[0].upper()}",
            ),
            distance=choose_with_edge_cases(rng, [distance], None, 70_000),
            category_name=choose_with_edge_cases(
                rng, ["M3039", " F4049", "m3039", "GERAL"], None, " ", "c" * 21
            ),
            overall_pos=choose_with_edge_cases(rng, [1, 2], None, 0),
            athlete_name=choose_with_edge_cases(
                rng, athlete_names, None, " ", "n" * 256
            ),
            team=choose_with_edge_cases(rng, teams, " ", "t" * 256),
            pace_text=rng.choice([None, "5:42", "5.42"]),
            gap_text=rng.choice([None, "+0:07", "-0:07"]),
        )

    def generate_listing_page(fetch_id):
        html = card(rng.choice(slugs)) + card(
            f"nova-{rng.randrange(30)}", rng.choice(["Lá - XX", "Cá - SP", "?"])
        )
        marker_only = '\N{BYTE ORDER MARK}<!-- href="/evento/ -->'
        html = choose_with_edge_cases(
            rng,
            [html, html + generate_tag_soup(rng)],
            None,
            "",
            "<p>fim</p>\r\n",
            marker_only,
        )
        page_no = choose_with_edge_cases(rng, range(4), -1, 7, 2**63 - 1)
        return page(
            fetch_id,
            html,
            rng.randrange(-1, 14),
            page_no,
            choose_with_edge_cases(rng, [200, 200, None], 399, 400, 503),
        )

    lines = [generate_feed_line(line_id) for line_id in range(400)]
    return {
        "listing_pages": [generate_listing_page(fetch_id) for fetch_id in range(120)],
        "race_records": generate_records(
            rng, 400, [*slugs[:8], *(f"nova-{n}" for n in range(60)), *["nova-0"] * 30]
        ),
        "result_feed": lines + rng.choices(lines, k=60),
        "state_names": list(BRAZILIAN_STATES.items()),
        "holidays": [
            (rng.choice(dates), rng.choice([None, "SP", "SP", "sp", "RJ"]), None)
            for _ in range(14)
        ],
        "pages": [
            (
                n,
                choose_with_edge_cases(
                    rng,
                    ["https://a.example/x/y?z", "http://B.example:81"],
                    None,
                    "ftp://c",
                ),
                generate_tag_soup(rng),
            )
            for n in range(30)
        ],
        "states": [
            (1, "Sao Paulo", "SP"),
            (2, "Rio de Janeiro", "RJ"),
            (5, "Virtual", "VT"),
            (6, "Virtual", ""),
        ],
        "cities": [
            *(
                (1, "Campinas", 1),
                (2, "Campinas", 2),
                (3, "Órfã", 7),
                (4, "c" * 151, 6),
                (5, "Santos", 1),
            ),
            *((-1, "CAMPINAS ", 1), (-2, "Orfa", 7)),
        ],
        "calendar_dates": [
            (
                n,
                day,
                choose_with_edge_cases(rng, [day.day], 32),
                day.month,
                day.year,
                choose_with_edge_cases(rng, [day.isoweekday()], 0, 3),
                n % 5 == 0,
            )
            for n, day in enumerate(dates)
        ],
        "categories": [
            (1, "M3039"),
            (2, "F4049"),
            (3, "GERAL"),
            (4, "M5059"),
            (5, "c" * 21),
            (9, "PCD"),
        ],
        "races": [
            (
                *(
                    n,
                    slug,
                    choose_with_edge_cases(
                        rng, [compute_slug_hash(slug)], f"stale-{n}"
                    ),
                ),
                choose_with_edge_cases(rng, race_names, "", "ab", "abc", "Meia"),
                *(
                    choose_with_edge_cases(rng, [1, 1, 1, 2, 4, 5], 3, 6),
                    choose_with_edge_cases(rng, range(len(dates)), 18),
                    START_TIME,
                ),
            )
            for n, slug in enumerate(slugs, 1)
        ],
        "modalities": [
            (n, *modality, choose_with_edge_cases(rng, range(12), None, -3, 2**31 - 1))
            for n, modality in enumerate(modalities, 1)
        ],
        "race_results": [
            generate_result(result_id)
            for result_id in rng.sample(range(-50, 5000), 900)
        ],
    }
