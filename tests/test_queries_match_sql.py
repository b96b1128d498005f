"""Test that every query matches its reference SQL exactly, if it has any, and runs on empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tagtide.plans.catalog import QUERIES, sql_of
from tagtide.sources.inbox import MAX_FILES_SETTING
from tests.sql_check import assert_matches_sql

QUERIES_WITH_SQL = [name for name in QUERIES if sql_of(name)]
CASES = [
    *[("odd_dir", name) for name in QUERIES_WITH_SQL],
    *[("small_dir", name) for name in QUERIES_WITH_SQL],
    *[("empty_dir", name) for name in QUERIES],
]


def checked_rows(spark, data_dir: str, name: str) -> int:
    """Run a query, validate it against its reference SQL if it has any, and return its row count.

    The limit on files per micro-batch must not affect the result, even though each input chunk has several files.
    """
    spark.conf.set(MAX_FILES_SETTING, 1)
    result = QUERIES[name](spark, data_dir)
    return (
        assert_matches_sql(result, data_dir, sql_of(name))
        if name in QUERIES_WITH_SQL
        else len(result.collect())
    )


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Futures for the selected cases, run concurrently because one small query leaves most cores idle."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["data"], case["name"]): pool.submit(
            checked_rows,
            spark.newSession(),
            request.getfixturevalue(case["data"]),
            case["name"],
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("data", "name"), CASES)
def test_query(outcomes, data, name):
    n_rows = outcomes[data, name].result()
    if data == "odd_dir":
        assert n_rows > 0
    elif name not in QUERIES_WITH_SQL:
        assert n_rows == 0
