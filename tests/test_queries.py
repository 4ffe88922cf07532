"""Check named queries against their reference SQL and run them on empty tables."""

from importlib import import_module

from largada.plans.catalog import get_named_queries
from tests.comparing import (
    assert_matches_sql,
    parametrize_queries,
    parametrize_datasets,
)

QUERIES = get_named_queries()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}
EMPTY_STORE_ROW_COUNTS = {
    "bootstrap_store": 7,
    "resume_stopped_load": 20,
    "audit_store_keys": 15,
    "audit_required_values": 37,
}


@parametrize_queries(*SQL_STATEMENTS)
def test_query_matches_reference_sql(answer, data_dir, name):
    assert_matches_sql(answer, data_dir, SQL_STATEMENTS[name])


@parametrize_queries(*QUERIES)
@parametrize_datasets("empty")
def test_query_runs_on_empty_tables(answer, name):
    assert len(answer.collect()) == EMPTY_STORE_ROW_COUNTS.get(name, 0)
