"""Compare each deterministic query with its DuckDB SQL spec on sample and edge-case data."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark import inheritable_thread_target

from dockstats.catalog import discover_queries
from dockstats.plans.pipeline.staging import MissingSnapshotsError
from dockstats.session import settings_applied
from dockstats.specifications import get_sql_specification
from tests.builders import write_data_dir

QUERIES = discover_queries()
QUERIES_WITH_SPEC = [
    name for name, query in QUERIES.items() if get_sql_specification(query)
]

DATE_DEPENDENT_QUERIES = {
    "daily_refresh",
    "ensure_tables",
    "overwrite_table",
    "replace_partition",
    "scan_table",
    "stage_info",
}


@contextmanager
def running_ahead(request, spark, data_dir: str) -> Iterator[dict[str, Future]]:
    """Run the selected tests' queries concurrently, since no single query saturates the cores."""

    def run_query(query: Callable):
        return query(spark, data_dir).toArrow()

    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    query_names = [test.callspec.params["name"] for test in tests]
    pool = ThreadPoolExecutor(4)
    with_session = inheritable_thread_target(spark)
    try:
        yield {
            name: pool.submit(with_session(run_query), QUERIES[name])
            for name in query_names
        }
    finally:
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="class")
def sample_results(request, spark, sample_dir):
    with running_ahead(request, spark, sample_dir) as results:
        yield results


@pytest.fixture(scope="class")
def odd_results(request, spark, odd_dir):
    # The edge-case data has slots in this time zone's spring DST gap.
    tz_conf = {"spark.sql.session.timeZone": "America/New_York"}
    with settings_applied(spark, tz_conf), running_ahead(
        request, spark, odd_dir
    ) as results:
        yield results


@pytest.fixture(scope="class")
def empty_results(request, spark, tmp_path_factory):
    with running_ahead(
        request, spark, write_data_dir(tmp_path_factory.mktemp("empty"))
    ) as results:
        yield results


class TestEmptyData:
    @pytest.mark.parametrize("name", QUERIES)
    def test_empty_input_produces_no_results(self, name, empty_results):
        if name in DATE_DEPENDENT_QUERIES:
            assert isinstance(empty_results[name].exception(), MissingSnapshotsError)
        elif name == "station_attribute_effects":
            assert empty_results[name].result()["coefficient"].to_pylist() == [None] * 6
        else:
            assert empty_results[name].result().num_rows == 0
