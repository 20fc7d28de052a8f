"""Check that Spark queries return the same rows as their reference SQL run in DuckDB."""

from importlib import import_module

import pytest

from tests.support import assert_matches_sql

MODULES = ("timetables", "bands", "fleet", "preparation", "models")
# Queries that build on most of the others.
COMPOSITES = (
    "service_table",
    "walkable_service",
    "scheduled_vs_actual",
    "fleet_corridor_stream",
    "mark_passages",
    "feature_vectors",
    "group_k_fold",
)


def iter_query_sql_pairs():
    for module_name in MODULES:
        query_module, sql_module = (
            import_module(f"buscadence.queries.{module_name}{suffix}")
            for suffix in ("", "_sql")
        )
        for name, sql in vars(sql_module).items():
            query = getattr(query_module, name.lower(), None)
            if (
                not name.startswith("_")
                and getattr(query, "__module__", None) == query_module.__name__
            ):
                yield pytest.param(query, sql, id=name.lower())


@pytest.mark.parametrize(
    ("query", "sql"), [case for case in iter_query_sql_pairs() if case.id in COMPOSITES]
)
def test_composite_query_matches_reference_sql_on_sample_data(
    spark, data_dir, query, sql
):
    assert_matches_sql(query(spark, data_dir), sql, data_dir)
