"""Edge-case tests for column functions. The unusual input strings are synthetic."""

import sys
import unicodedata
from datetime import date
from hashlib import md5

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, decode, explode, lit, lpad, struct, unhex

from largada.functions import dates, listing, numbers, places, text
from largada.sources.tables import get_default_state_names
from tests.comparing import assert_has_rows, read_rows


def apply_column_function(spark, function, values, dtype="string"):
    df = spark.range(1).select(
        explode(array(*(lit(value).cast(dtype) for value in values))).alias("value")
    )
    return [row[0] for row in df.select(function(col("value"))).collect()]


def with_unpacked_parts(function):
    return lambda parts: function(parts[0], parts[1], parts[2])


def place(line):
    return struct(*listing.parse_location_fields(line).values())


CASES = {
    text.squeeze: {
        None: None,
        "": "",
        "a\xa0\xa0b": "a b",
        "\x1ca  b\n": "a b",
        " a b ": "a b",
    },
    text.slug_of_link: {
        "/evento/abc/": "abc",
        "/evento/a?q=1": "a?q=1",
        "/evento/": "evento",
        "/e/a/#x": "#x",
    },
    text.slug_hash: {
        None: md5(b"").hexdigest(),
        " AÇÃO\t": md5("ação".encode()).hexdigest(),
    },
    numbers.grouped_int: {
        "1.234": 1234,
        "12.5": 125,
        "...": None,
        "x 7 y 8": 7,
        "": None,
        "9" * 19: None,
    },
    numbers.strict_int: {
        "+2024": 2024,
        "-07": -7,
        "2024.1": None,
        "7º": None,
        "7\n": None,
        "2147483648": None,
    },
    numbers.duration_seconds: {
        **{
            "5:42": 342,
            "01:02:11": 3731,
            "+3:07": 187,
            "999:59:59": 3_599_999,
            "0:00": 0,
        },
        **dict.fromkeys(
            [
                "DNF",
                "5:60",
                "1:2",
                "-3:07",
                "1000:00",
                "1:00:00:00",
                "9" * 30 + ":00",
                "",
                None,
            ]
        ),
    },
    dates.month_number: {"jan": 1, "dez": 12, "sept": None, "": None, None: None},
    places.stored_state_code: {
        " sp ": "SP",
        "XX": "XX",
        "SPX": "NI",
        "": "NI",
        None: "NI",
        "ß": "SS",
    },
    places.stored_city_name: {
        " São  Paulo\xa0": "São  Paulo",
        "\t": "Não informado",
        None: "Não informado",
    },
    place: {
        "Mogi-Guaçu - SP | 1.234 concluintes": ("Mogi-Guaçu", "SP", 1234),
        "Rio - SPX | 5 Concluintes": ("Rio", "SP", None),
        "Rio - sp |12.0concluintes": (None, None, 120),
        "Rio&nbsp;&nbsp-&nbspRJ | ... concluintes | 5 concluintes": (
            "Rio ;",
            "RJ",
            None,
        ),
        "&nbsp- SP": ("", "SP", None),
        "- SP 5 concluintes": (None, None, None),
        None: (None, None, None),
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_string_edge_cases(spark, function):
    assert (
        dict(
            zip(
                CASES[function], apply_column_function(spark, function, CASES[function])
            )
        )
        == CASES[function]
    )


def test_parses_distance_lines(spark):
    lines = [
        ["5K", "5km", "010 k | 30 concluintes", "21.1K", "4x5K", "nº5K", "5K"],
        ["5 Kids"],
        [],
    ]
    expected = [[("5", None), ("010", 30), ("1", None), ("5", None)], None, None]
    assert (
        apply_column_function(spark, listing.distance_items, lines, "array<string>")
        == expected
    )


def test_date_formatting_and_validation(spark):
    cases = [
        ([2024, 2, 29], "2024-02-29", date(2024, 2, 29)),
        ([2024, 2, 31], "2024-02-31", None),
        ([1900, 2, 29], "1900-02-29", None),
        ([1582, 10, 10], "1582-10-10", date(1582, 10, 10)),
        ([1, 1, 1], "0001-01-01", date(1, 1, 1)),
        ([10_000, 1, 1], "10000-01-01", None),
        ([-24, 1, -3], "-024-01--3", None),
        ([2024, None, 1], None, None),
    ]
    parts, expected_texts, expected_dates = map(list, zip(*cases))
    assert (
        apply_column_function(
            spark, with_unpacked_parts(dates.date_text), parts, "array<int>"
        )
        == expected_texts
    )
    assert (
        apply_column_function(
            spark, with_unpacked_parts(dates.calendar_date), parts, "array<int>"
        )
        == expected_dates
    )
    assert apply_column_function(
        spark, dates.iso_weekday, ["2024-01-01", "2023-12-31"], "date"
    ) == [1, 7]


def test_whitespace_matches_python_across_unicode(spark):
    def to_char(code_point):
        return decode(unhex(lpad(F.hex(code_point), 8, "0")), "UTF-32")

    code_points = spark.range(sys.maxunicode + 1).filter(
        ~col("id").between(0xD800, 0xDFFF) & (col("id") != 0xFEFF)
    )
    expected = [
        code_point
        for code_point in range(sys.maxunicode + 1)
        if chr(code_point).isspace()
    ]
    for function in (text.strip, text.squeeze):
        assert [
            row.id
            for row in code_points.filter(function(to_char("id")) == "").collect()
        ] == expected


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.text(text.WHITE_SPACE + "  aZçÃİΣ한🏃\0\N{COMBINING ACUTE ACCENT}"),
        min_size=30,
        max_size=30,
    )
)
def test_name_normalization_matches_python(spark, names):
    assert apply_column_function(spark, text.name_key, names) == [
        " ".join(name.split()).lower() for name in names
    ]
    decomposed = [unicodedata.normalize("NFD", name) for name in names]
    unaccented = [
        "".join(c for c in name if not 0x300 <= ord(c) <= 0x36F) for name in decomposed
    ]
    assert apply_column_function(spark, text.without_accents, names) == unaccented


def test_default_state_names_match_official_names(spark, sample_dir):
    assert_has_rows(
        get_default_state_names(spark), read_rows(sample_dir, "state_names")
    )
