"""Check each exact query against its brute-force reference and, where available, its SQL equivalent."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pytest

from tests.brute_force import (
    campaigns,
    conversations,
    lookups,
    records,
    scoring,
    traces,
)
from tests.helpers import (
    LARGE_INPUT_CONF,
    assert_same_rows,
    get_test_data_dir,
    load_tables,
    to_tuples,
)
from vivabench.cli import get_named_queries
from vivabench.plans.statements import sql_statements
from vivabench.session import settings
from vivabench.sources.tables import SCHEMAS

QUERIES = get_named_queries()
BRUTE_FORCE = {
    name: getattr(module, name)
    for name in QUERIES
    for module in (records, lookups, conversations, campaigns, traces, scoring)
    if hasattr(module, name)
}


def run_sql(statement, data_dir):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            connection.read_parquet(
                str(path / "*" if path.is_dir() else path)
            ).create_view(table)
        return connection.sql(statement).to_arrow_table()


@pytest.fixture(scope="module")
def results(request, spark, odd_dir):
    """Yield futures for the selected queries, which run concurrently in separate sessions to save time."""

    def run_query(tables, name):
        session = spark.newSession()
        with settings(session, LARGE_INPUT_CONF if tables == "odd" else {}):
            return QUERIES[name](
                session, odd_dir if tables == "odd" else get_test_data_dir()
            ).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["tables"], case["name"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["odd", "given"])
@pytest.mark.parametrize("name", BRUTE_FORCE)
def test_query_matches_reference_implementations(results, odd_dir, name, tables):
    data_dir = odd_dir if tables == "odd" else get_test_data_dir()
    expected = list(BRUTE_FORCE[name](load_tables(data_dir)))
    assert expected
    actual = results[tables, name].result()
    assert_same_rows(actual, expected)
    if statement := sql_statements().get(name):
        sql_result = run_sql(statement, data_dir)
        assert sql_result.column_names == actual.column_names
        assert_same_rows(actual, to_tuples(sql_result))
