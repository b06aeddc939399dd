"""Test that each entry point with reference SQL matches that query's rows, types and ordering."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.statements import ORDERED_BY, REFERENCE_SQL
from tests.support import LARGE_SCALE_CONF, assert_matches_sql, sample_dir, settings


@pytest.fixture(
    scope="module",
    params=["sample tables", "awkward tables as if large", "empty tables"],
)
def comparisons(request, spark, awkward_dir, empty_dir):
    """Yield futures for the selected comparisons on one dataset, running a few at a time since each uses one core."""
    data_dir, conf_overrides = {
        "sample tables": (sample_dir("sf0.01"), {}),
        "awkward tables as if large": (awkward_dir, LARGE_SCALE_CONF),
        "empty tables": (empty_dir, {}),
    }[request.param]

    def compare(entry_point):
        result_df = entry_point(spark, data_dir)
        assert_matches_sql(
            result_df,
            data_dir,
            REFERENCE_SQL[entry_point],
            ORDERED_BY.get(entry_point, ()),
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    selected = [
        case["entry_point"] for case in cases if case["comparisons"] == request.param
    ]
    with settings(spark, conf_overrides), ThreadPoolExecutor(4) as pool:
        yield {
            entry_point: pool.submit(compare, entry_point) for entry_point in selected
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "entry_point", REFERENCE_SQL, ids=lambda entry_point: entry_point.__name__
)
def test_result_matches_reference_sql(comparisons, entry_point):
    comparisons[entry_point].result()
