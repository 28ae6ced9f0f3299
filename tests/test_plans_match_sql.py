"""Check that every plan with a DuckDB reference query returns the same result as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from newsloom.plans.catalog import discover_plans
from tests.compare import assert_matches_sql, get_reference_sql

PLANS = {
    name: plan for name, plan in discover_plans().items() if get_reference_sql(plan)
}
# The mart, plus plans whose rankings and thresholds need more rows than the edge-case export has.
SAMPLE_DATA_PLANS = (
    "category_summary",
    "mart_maintenance",
    "category_families",
    "category_name_variants",
    "category_spike_days",
    "headline_keywords",
    "weekly_top_categories",
)
CASES = [("odd", name) for name in PLANS] + [
    ("sample", name) for name in SAMPLE_DATA_PLANS
]


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected cases concurrently, since none is large enough to saturate Spark."""

    def compare(data_dir, plan):
        # Use a separate session per plan to isolate its temp views.
        assert_matches_sql(
            plan(spark.newSession(), data_dir), get_reference_sql(plan), data_dir
        )

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (dataset, name): pool.submit(
                compare, request.getfixturevalue(dataset), PLANS[name]
            )
            for dataset, name in (
                test.callspec.params["case"] for test in selected_tests
            )
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_plan_matches_reference_sql(comparisons, case):
    comparisons[case].result()
