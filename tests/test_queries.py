"""Test every query against its reference SQL in DuckDB or a brute-force implementation."""

from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from tallygrove.cli import named_queries
from tests.helpers import lowered_limits
from tests.verification import verify

QUERIES = named_queries()


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def outcomes(request, spark) -> dict[str, Future]:
    """Run the selected queries concurrently, since a single query leaves most cores idle.

    The edge-case tables use lowered limits to exercise the skew-handling code paths.
    """
    data_dir = request.getfixturevalue(request.param)
    selected_tests = request.session.items
    cases = [
        item.callspec.params
        for item in selected_tests
        if "outcomes" in item.fixturenames
    ]
    query_names = [case["name"] for case in cases if case["outcomes"] == request.param]
    limits = lowered_limits(spark) if request.param == "awkward_dir" else nullcontext()
    with limits, ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(verify, spark, data_dir, name) for name in query_names
        }


@pytest.mark.parametrize("name", QUERIES)
def test_query(outcomes, name):
    outcomes[name].result()
