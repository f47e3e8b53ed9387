"""Check that each report and job preview returns the same result as its plain SQL equivalent."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shopmart.commands import discover_shop_queries
from shopmart.operators import sequences
from shopmart.plain_sql import get_plain_sql
from shopmart.previews import PREVIEWS
from shopmart.sources import partitions
from tests.duck import assert_matches_sql

QUERIES_WITH_SQL = [
    query for query in (*discover_shop_queries(), *PREVIEWS) if get_plain_sql(query)
]


@pytest.fixture(scope="module", params=["sample_shop", "awkward_shop"])
def folder(request):
    """Yield each dataset's path, forcing many small partitions and slices for `awkward_shop`."""
    with pytest.MonkeyPatch.context() as patch:
        if request.param == "awkward_shop":
            patch.setattr(partitions, "PARTITION_ROWS", 60)
            patch.setattr(sequences, "MIN_SLICE_ROWS", 5)
        yield request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, folder):
    """Run the selected queries concurrently, since a single query leaves most cores idle."""
    selected_queries = dict.fromkeys(
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    )

    def run_query(query):
        return query(spark, folder).toArrow()

    with ThreadPoolExecutor(8) as pool:
        yield {query: pool.submit(run_query, query) for query in selected_queries}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", QUERIES_WITH_SQL, ids=lambda query: query.__name__)
def test_result_matches_plain_sql(results, folder, query):
    result = results[query].result()
    assert result.num_rows > 0
    assert_matches_sql(result, folder, get_plain_sql(query))
