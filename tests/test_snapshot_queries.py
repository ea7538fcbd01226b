"""Verify that queries match their DuckDB reference SQL, where available, and that all handle empty input."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from skyledger.query_index import snapshot_queries
from tests.comparison import assert_same_rows, run_sql
from tests.hostile import write_snapshot

QUERIES = snapshot_queries()


def get_reference_sql(name: str) -> str | None:
    module = QUERIES[name].__module__.removesuffix("queries") + "sql"
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


@pytest.fixture(scope="module")
def empty(tmp_path_factory):
    return write_snapshot(tmp_path_factory.mktemp("empty"), seed=0, empty=True)


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Yield futures for the selected queries, run four at a time since scheduling overhead dominates on small data."""

    def run_query(name: str, data_dir: str):
        return QUERIES[name](spark.newSession(), data_dir).toArrow()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    cases = [(params["name"], params["snapshot"]) for params in selected_params]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, snapshot): pool.submit(
            run_query, name, request.getfixturevalue(snapshot)
        )
        for name, snapshot in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("snapshot", ["feed", "hostile"])
@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_sql(request, outcomes, name, snapshot):
    expected = run_sql(request.getfixturevalue(snapshot), get_reference_sql(name))
    assert expected.num_rows > 0
    assert_same_rows(outcomes[name, snapshot].result(), expected)


@pytest.mark.parametrize("snapshot", ["empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_empty_result(outcomes, name, snapshot):
    assert outcomes[name, snapshot].result().num_rows == 0


def test_only_approximate_and_model_queries_lack_reference_sql():
    without_sql = {
        name
        for name in QUERIES
        if not get_reference_sql(name) and not name.startswith("approx_")
    }
    assert {QUERIES[name].__module__ for name in without_sql} == {
        "skyledger.models.queries"
    }
