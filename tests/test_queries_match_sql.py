"""Tests that every query with reference SQL returns exactly the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.plans.catalog import QUERIES
from tests.awkward import generate_edge_case_tables
from tests.building import write_extract
from tests.comparing import assert_matches_sql

WITH_SQL = [name for name, query in QUERIES.items() if query.sql]
WITHOUT_SQL = [name for name in QUERIES if name not in WITH_SQL]
ORDERED = {
    "monthly_volume",
    "merchant_category_spend",
    "cashout_fee_revenue",
    "top_transfer_recipients",
    "age_band_activity",
}
CONCURRENT_QUERIES = 6


@pytest.fixture(scope="module")
def folders(data_dir, tmp_path_factory):
    return {
        "sample": str(data_dir / "sf0.01"),
        "awkward": write_extract(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
        ),
        "empty": write_extract(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="module")
def row_counts(request, spark, folders):
    """Run and validate the selected cases concurrently, since a single query on small inputs leaves most cores idle."""

    def run_case(name, extract):
        query, folder = QUERIES[name], folders[extract]
        result_df = query.run(spark, folder)
        return (
            assert_matches_sql(result_df, query.sql, folder, name in ORDERED)
            if query.sql
            else len(result_df.collect())
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(CONCURRENT_QUERIES) as pool:
        yield {
            (case["name"], case["extract"]): pool.submit(run_case, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("extract", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(row_counts, name, extract):
    row_count = row_counts[name, extract].result()
    assert row_count > 0 or extract == "empty"


@pytest.mark.parametrize("extract", ["awkward", "empty"])
@pytest.mark.parametrize("name", WITHOUT_SQL)
def test_query_without_sql_is_empty_iff_input_is_empty(row_counts, name, extract):
    assert (row_counts[name, extract].result() == 0) == (extract == "empty")
