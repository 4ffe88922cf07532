"""Catalog of named queries, used by the CLI and by tests that cover every query."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from largada.plans import (
    extraction,
    models,
    race_loading,
    reports,
    result_loading,
    streams,
    upkeep,
)

type Query = Callable[[SparkSession, str], DataFrame]


def get_named_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: member
        for module in (
            extraction,
            race_loading,
            result_loading,
            upkeep,
            reports,
            streams,
            models,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
