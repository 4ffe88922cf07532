"""Table definitions: columns, keys, foreign keys, range and length constraints, and defaults.

Parquet enforces none of these. The loaders validate rows against the definitions before writing, and the
audits check stored rows against the same definitions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import length, lit, when

SMALLINT_MAX = 2**15 - 1
INT_MAX = 2**31 - 1


@dataclass(frozen=True)
class Field:
    """A column definition. ``parent`` is the table a foreign key references; ``default`` is a SQL expression."""

    name: str
    dtype: str
    required: bool = True
    bounds: tuple[int, int] | None = None
    max_length: int | None = None
    parent: str | None = None
    default: str | None = None

    def exceeds_limit(self, value: Column) -> Column:
        """Check whether a value violates the range or length constraint, if any. Both yield null for a null value."""
        if self.bounds is not None:
            return ~value.between(*self.bounds)
        if self.max_length is not None:
            return length(value) > self.max_length
        return lit(False)

    def refuses(self, value: Column) -> Column:
        """Check whether a value violates the not-null, range or length constraint. The result is never null."""
        return when(value.isNull(), self.required).otherwise(self.exceeds_limit(value))


@dataclass(frozen=True)
class Table:
    """A store table definition. The first field is the primary key."""

    name: str
    fields: tuple[Field, ...]
    unique: tuple[tuple[str, ...], ...]

    def __getitem__(self, name: str) -> Field:
        return {field.name: field for field in self.fields}[name]

    @property
    def id(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.dtype}" for field in self.fields)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast columns to match the table schema, filling missing columns with their defaults."""
        input_columns = set(df.columns)
        exprs = [
            f.default if f.default and f.name not in input_columns else f.name
            for f in self.fields
        ]
        return df.selectExpr(
            *(
                f"CAST({expr} AS {f.dtype}) AS {f.name}"
                for expr, f in zip(exprs, self.fields)
            )
        )


STATES = Table(
    "states",
    (
        Field("state_id", "bigint"),
        Field("state_name", "string", max_length=100),
        Field("state_code", "string", max_length=2),
    ),
    unique=(("state_name",), ("state_code",)),
)

CITIES = Table(
    "cities",
    (
        Field("city_id", "bigint"),
        Field("city_name", "string", max_length=150),
        Field("state_id", "bigint", parent="states"),
    ),
    unique=(("city_name", "state_id"),),
)

CALENDAR_DATES = Table(
    "calendar_dates",
    (
        Field("date_id", "bigint"),
        Field("cal_date", "date"),
        Field("cal_day", "smallint", bounds=(1, 31)),
        Field("cal_month", "smallint", bounds=(1, 12)),
        Field("cal_year", "smallint"),
        Field("day_of_week", "smallint", bounds=(1, 7)),
        Field("is_holiday", "boolean", default="false"),
    ),
    unique=(("cal_date",),),
)

RACES = Table(
    "races",
    (
        Field("race_id", "bigint"),
        Field("slug", "string", max_length=255),
        Field("hash_slug", "string", max_length=32),
        Field("race_name", "string", max_length=255),
        Field("city_id", "bigint", parent="cities"),
        Field("date_id", "bigint", parent="calendar_dates"),
        Field("created_at", "timestamp", default="current_timestamp()"),
    ),
    unique=(("hash_slug",),),
)

MODALITIES = Table(
    "modalities",
    (
        Field("modality_id", "bigint"),
        Field("race_id", "bigint", parent="races"),
        Field("distance", "smallint", bounds=(1, SMALLINT_MAX)),
        Field("finishers", "int", required=False, bounds=(0, INT_MAX)),
    ),
    unique=(("race_id", "distance"),),
)

CATEGORIES = Table(
    "categories",
    (
        Field("category_id", "bigint"),
        Field("category_name", "string", max_length=20),
    ),
    unique=(("category_name",),),
)

RACE_RESULTS = Table(
    "race_results",
    (
        Field("result_id", "bigint"),
        Field("race_id", "bigint", parent="races"),
        Field("modality_id", "bigint", parent="modalities"),
        Field("category_id", "bigint", parent="categories"),
        Field("overall_pos", "int", bounds=(1, INT_MAX)),
        Field("bib_number", "string", required=False, max_length=20),
        Field("athlete_name", "string", max_length=255),
        Field("team", "string", required=False, max_length=255),
        Field("pace_s", "bigint", required=False),
        Field("finish_s", "bigint"),
        Field("gap_s", "bigint", required=False),
    ),
    unique=(("modality_id", "category_id", "bib_number"),),
)

STORE_TABLES = {
    table.name: table
    for table in (
        STATES,
        CITIES,
        CALENDAR_DATES,
        RACES,
        MODALITIES,
        CATEGORIES,
        RACE_RESULTS,
    )
}

# Data files for these tables are sorted by the lookup key that streaming jobs use.
CLUSTERING_KEYS = {
    "race_results": "modality_id",
    "line_log": "line_id",
    "session_lines": "line_id",
}

# Job input schemas. Inputs are read as is, so they declare only columns and types.
INPUT_SCHEMAS = {
    "listing_pages": (
        "fetch_id bigint, crawl_id bigint, page_no bigint, url string, http_status int, "
        "fetched_at timestamp, html string"
    ),
    "race_records": (
        "seq bigint, batch_id bigint, scraped_at timestamp, url string, slug string, race_name string, "
        "race_year int, race_month int, race_day int, city_name string, state_code string, "
        "total_finishers bigint, distances array<struct<km: string, finishers: bigint>>"
    ),
    "result_feed": (
        "line_id bigint, scraped_at timestamp, slug string, distance int, category_name string, "
        "overall_pos int, bib_number string, athlete_name string, team string, "
        "pace_text string, finish_text string, gap_text string"
    ),
    "state_names": "state_code string, state_name string",
    "holidays": "holiday_date date, state_code string, holiday_name string",
    "pages": "page_id bigint, url string, html string",
}

# Output schema of the extraction step. The first three columns define the load order.
EXTRACTED_RECORDS_SCHEMA = (
    "crawl_id bigint, page_no bigint, pos int, url string, slug string, race_name string, "
    "race_year int, race_day int, race_month int, month_abbr string, date_text string, city_name string, "
    "state_code string, total_finishers bigint, distances array<struct<km: string, finishers: bigint>>"
)

SCHEMAS = INPUT_SCHEMAS | {name: table.ddl for name, table in STORE_TABLES.items()}


def get_foreign_keys() -> list[tuple[Table, Field]]:
    """Return a (child table, field) pair for every foreign key in the store."""
    return [
        (table, field)
        for table in STORE_TABLES.values()
        for field in table.fields
        if field.parent
    ]
