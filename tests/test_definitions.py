"""Check that every query with a reference SQL definition returns the same result as that SQL.

The edge-case tables run with the execution plans intended for large inputs. A single query leaves
most cores idle on tables this small, so the selected queries run concurrently and each test waits
on its own future.
"""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.conftest import LARGE_INPUT_CONF
from tests.support.compare import assert_matches_definition
from trendlake.definitions import definition_sql
from trendlake.query_index import QUERIES
from trendlake.session import clone_session

QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if definition_sql(query)]


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def comparisons(request, spark) -> Iterator[dict[str, Future]]:
    dataset = request.param
    tables_dir = request.getfixturevalue(f"{dataset}_dir")
    session = clone_session(spark, LARGE_INPUT_CONF if dataset == "awkward" else {})
    selected_tests = {item.name for item in request.session.items}
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        name: pool.submit(assert_matches_definition, session, QUERIES[name], tables_dir)
        for name in QUERIES_WITH_SQL
        if f"test_query[{dataset}-{name}]" in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query(comparisons, name):
    comparisons[name].result()
