import inspect
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.builders import odd_tables, write_table

# The tests run thousands of short jobs, whose generated code is never worth optimising.
JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -XX:TieredStopAtLevel=1"
)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a local session in a DST time zone. Results must not depend on the session zone."""
    settings = {
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.driver.memory": "4g",
        "spark.log.level": "OFF",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "3",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    return SparkSession.builder.master("local[*]").config(map=settings).getOrCreate()


@pytest.fixture
def tiny_arrow_batches(spark):
    """Limit the Arrow batches passed to Python tasks to three rows."""
    config_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(config_key, 3)
    yield
    spark.conf.unset(config_key)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> Path:
    """Create a data folder containing the edge-case tables from `odd_tables`."""
    data_dir = tmp_path_factory.mktemp("odd")
    for name, rows in odd_tables().items():
        write_table(data_dir, name, rows)
    return data_dir


@pytest.fixture(scope="session")
def job_outcomes() -> dict[Callable, dict[str, Future]]:
    return {}


@pytest.fixture
def side_by_side(request, job_outcomes, tmp_path_factory):
    """Run `check(name, tmp_dir)` concurrently for a test that is parametrized by job `name`.

    Small Spark jobs spend most of their time waiting, so the first case runs the checks for all
    selected cases in a thread pool. Each case then reports its own outcome.
    """

    def run(check: Callable[[str, Path], None], name: str) -> None:
        if request.function not in job_outcomes:
            cases = (
                item
                for item in request.session.items
                if item.function is request.function
            )
            names = [case.callspec.params["name"] for case in cases]
            with ThreadPoolExecutor(5) as pool:
                futures = {
                    n: pool.submit(check, n, tmp_path_factory.mktemp(n)) for n in names
                }
            job_outcomes[request.function] = futures
        job_outcomes[request.function][name].result()

    return run


_OUTCOME = pytest.StashKey[Future]()


def _get_concurrent_test_args(test: pytest.Function) -> dict | None:
    """Return a test's arguments, with None for `spark` and `tmp_path`, if it can run in threads."""
    params = test.callspec.params if hasattr(test, "callspec") else {}
    fixtures = inspect.signature(test.function).parameters.keys() - params.keys()
    is_concurrent = test.get_closest_marker(
        "concurrent"
    ) and not test.get_closest_marker("alone")
    fixtures_supported = "spark" in fixtures and fixtures <= {"spark", "tmp_path"}
    return (
        {**dict.fromkeys(fixtures), **params}
        if is_concurrent and fixtures_supported
        else None
    )


@pytest.fixture(autouse=True)
def concurrent_tests(request, tmp_path_factory) -> None:
    """Run a module's `concurrent` tests in threads when the first starts, like `side_by_side`."""
    if (
        _OUTCOME in request.node.stash
        or _get_concurrent_test_args(request.node) is None
    ):
        return
    spark = request.getfixturevalue("spark")
    with ThreadPoolExecutor(5) as pool:
        for test in request.session.items:
            if test.module is request.module and (
                arguments := _get_concurrent_test_args(test)
            ):
                fixtures = {"spark": spark, "tmp_path": tmp_path_factory.mktemp("test")}
                arguments |= {
                    name: fixtures[name] for name in fixtures.keys() & arguments.keys()
                }
                test.stash[_OUTCOME] = pool.submit(test.function, **arguments)


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    """Report the stored outcome of a test that already ran in a thread instead of rerunning it."""
    if _OUTCOME not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[_OUTCOME].result()
    return True
