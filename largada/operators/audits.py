"""Data quality checks for the constraints in ``largada.schema``, which file storage cannot enforce."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    isnull,
    length,
    lit,
    struct,
    when,
)

from largada.functions.dates import calendar_parts
from largada.functions.text import slug_hash, strip
from largada.operators.groups import union_by_name
from largada.schema import (
    CALENDAR_DATES,
    RACE_RESULTS,
    RACES,
    STORE_TABLES,
    Field,
    Table,
)
from largada.sources.tables import Tables


def audit_keys(tables: Tables) -> DataFrame:
    """Count checked rows, duplicate keys and surplus rows for each primary key and unique constraint.

    As in SQL, rows with a null in the key are exempt.
    """

    def audit_key(table: Table, df: DataFrame, key: tuple[str, ...]) -> DataFrame:
        key_counts = df.dropna(subset=list(key)).groupBy(*key).count()
        return key_counts.selectExpr(
            f"'{table.name}' AS table_name",
            f"'{','.join(key)}' AS key_columns",
            "coalesce(sum(count), 0) AS checked_rows",
            "count_if(count > 1) AS repeated_keys",
            "coalesce(sum(count - 1), 0) AS surplus_rows",
        )

    table_dfs = [(table, tables[table.name]) for table in STORE_TABLES.values()]
    return union_by_name(
        audit_key(table, df, key)
        for table, df in table_dfs
        for key in [(table.id,), *table.unique]
    )


def audit_completeness(tables: Tables) -> DataFrame:
    """Count rows, nulls and blank strings per column, in one pass over each table.

    A column fails only if it is required and contains nulls.
    """

    def column_metrics(field: Field) -> Column:
        null_count = count("*") - count(field.name)
        blank_count = (
            count_if(strip(field.name) == "")
            if field.dtype == "string"
            else lit(0).cast("bigint")
        )
        return struct(
            lit(field.name).alias("column_name"),
            lit(field.required).alias("is_required"),
            count("*").alias("row_count"),
            null_count.alias("null_count"),
            blank_count.alias("blank_count"),
        )

    metrics_df = union_by_name(
        tables[name].agg(
            lit(name).alias("table_name"),
            array(*map(column_metrics, table.fields)).alias("columns"),
        )
        for name, table in STORE_TABLES.items()
    )
    passed = ~col("is_required") | (col("null_count") == 0)
    return metrics_df.select("table_name", inline("columns")).withColumn(
        "passed", passed
    )


def limit_violations(tables: Tables) -> DataFrame:
    """Return all range and length violations, with the offending value or length as ``measured``."""

    def check_limit(field: Field) -> Column:
        value = col(field.name)
        rule, measured = ("range", value) if field.bounds else ("length", length(value))
        details = {"rule": lit(rule), "measured": measured.cast("bigint")}
        return _build_violation(field.exceeds_limit(value), field.name, details)

    return union_by_name(
        _explode_violations(
            table,
            tables[name],
            [check_limit(f) for f in table.fields if f.bounds or f.max_length],
        )
        for name, table in STORE_TABLES.items()
    )


def orphans(tables: Tables) -> DataFrame:
    """Return foreign keys with no parent row, from one scan of each table. Children of orphans are not reported."""

    def find_orphans(table: Table, foreign_keys: list[Field]) -> DataFrame:
        df = tables[table.name]
        for fk in foreign_keys:
            df = df.join(
                tables[fk.parent].selectExpr(fk.name, f"true AS in_{fk.parent}"),
                fk.name,
                "left",
            )
        violations = [
            _build_violation(
                isnull(f"in_{fk.parent}"), fk.name, {"missing_id": col(fk.name)}
            )
            for fk in foreign_keys
        ]
        return _explode_violations(table, df, violations)

    references = (
        (table, [field for field in table.fields if field.parent])
        for table in STORE_TABLES.values()
    )
    return union_by_name(
        find_orphans(table, foreign_keys)
        for table, foreign_keys in references
        if foreign_keys
    )


def derived_value_mismatches(tables: Tables) -> DataFrame:
    """Return slug hashes, date parts and result race ids that are inconsistent with their source values."""

    def find_mismatches(
        table: Table, df: DataFrame, expectations: dict[str, Column]
    ) -> DataFrame:
        violations = [
            _build_violation(
                col(name) != expected,
                name,
                {
                    "stored_value": col(name).cast("string"),
                    "expected_value": expected.cast("string"),
                },
            )
            for name, expected in expectations.items()
        ]
        return _explode_violations(table, df, violations)

    modality_races = tables["modalities"].selectExpr(
        "modality_id", "race_id AS owner_id"
    )
    joined_results = tables["race_results"].join(modality_races, "modality_id")
    return union_by_name(
        [
            find_mismatches(RACES, tables["races"], {"hash_slug": slug_hash("slug")}),
            find_mismatches(
                CALENDAR_DATES, tables["calendar_dates"], calendar_parts("cal_date")
            ),
            find_mismatches(RACE_RESULTS, joined_results, {"race_id": col("owner_id")}),
        ]
    )


def _build_violation(
    is_violated: Column, column_name: str, details: dict[str, Column]
) -> Column:
    detail_cols = (value.alias(name) for name, value in details.items())
    return when(
        is_violated, struct(lit(column_name).alias("column_name"), *detail_cols)
    )


def _explode_violations(
    table: Table, df: DataFrame, violations: Sequence[Column]
) -> DataFrame:
    """Return one row per non-null violation, from a single scan of the table."""
    return (
        df.filter(coalesce(*violations).isNotNull())
        .select(
            col(table.id).alias("row_id"), explode(array(*violations)).alias("finding")
        )
        .filter(col("finding").isNotNull())
        .select(lit(table.name).alias("table_name"), "row_id", "finding.*")
    )
