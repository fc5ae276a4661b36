"""Test that each query with a reference SQL statement returns the same rows as DuckDB."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from hearthline import plans
from tests.support import assert_matches_sql, configured

QUERY_MODULES = [
    module.name.removesuffix("_sql")
    for module in pkgutil.iter_modules(plans.__path__)
    if module.name.endswith("_sql") and module.name != "shared_sql"
]


def find_queries_with_sql(module_names) -> dict:
    """Map query names to (function, SQL statement) pairs, skipping queries without reference SQL."""
    queries = {}
    for module_name in module_names:
        query_module = importlib.import_module(f"hearthline.plans.{module_name}")
        statements = vars(
            importlib.import_module(f"hearthline.plans.{module_name}_sql")
        )
        for name, query in vars(query_module).items():
            if (
                name.upper() in statements
                and getattr(query, "__module__", "") == query_module.__name__
            ):
                queries[name] = (query, statements[name.upper()])
    return queries


ALL_QUERIES = find_queries_with_sql(QUERY_MODULES)
JOIN_QUERIES = find_queries_with_sql(["upkeep", "joins", "text_features"])
AGGREGATION_QUERIES = find_queries_with_sql(["data_quality", "hosts", "labels"])


def run_concurrently(spark, data_dir: str, queries: dict) -> dict:
    """Run the queries in a thread pool and return the completed futures by query name.

    A single query is too small to keep all cores busy.
    """

    def run_query(name: str):
        return queries[name][0](spark, data_dir).toArrow()

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, name) for name in queries}


@pytest.fixture(scope="module")
def awkward_results(spark, awkward_dir):
    return run_concurrently(spark, awkward_dir, ALL_QUERIES)


@pytest.fixture(scope="module")
def shuffled_results(spark, awkward_dir):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        return run_concurrently(spark, awkward_dir, JOIN_QUERIES)


@pytest.fixture(scope="module")
def empty_results(spark, empty_dir):
    return run_concurrently(spark, empty_dir, AGGREGATION_QUERIES)


@pytest.mark.parametrize("name", ALL_QUERIES)
def test_matches_sql_on_edge_cases(awkward_results, awkward_dir, name):
    assert_matches_sql(
        awkward_results[name].result(), ALL_QUERIES[name][1], awkward_dir
    )


@pytest.mark.parametrize("name", JOIN_QUERIES)
def test_matches_sql_with_auto_broadcast_disabled(shuffled_results, awkward_dir, name):
    assert_matches_sql(
        shuffled_results[name].result(), ALL_QUERIES[name][1], awkward_dir
    )


@pytest.mark.parametrize("name", AGGREGATION_QUERIES)
def test_matches_sql_on_empty_tables(empty_results, empty_dir, name):
    assert_matches_sql(empty_results[name].result(), ALL_QUERIES[name][1], empty_dir)
