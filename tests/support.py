"""Test helpers for running jobs and comparing their results."""

import inspect
import math
import os
import time
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from panewright.plans.catalog import JOBS
from panewright.storage import SharedPath
from panewright.streaming.options import Mode, RunOptions
from panewright.streaming.sinks import read_published_messages
from tests.builders import arrow_table, write_table


def data_dir(scale: str) -> Path:
    return Path(os.environ["TEST_DATA_DIR"]) / scale


def expected_sql(name: str) -> str | None:
    """Return the reference SQL for a job, or None if it has none."""
    module = f"{JOBS[name].__module__}_sql"
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


def run_sql(sql: str, source_dir: Path) -> pa.Table:
    """Run SQL in DuckDB with each Parquet table in `source_dir` registered as a view."""
    with duckdb.connect() as connection:
        for table_path in Path(source_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.read_parquet(str(files)).create_view(table_path.stem)
        return connection.sql(sql).to_arrow_table()


def plain(result: DataFrame | pa.Table) -> pa.Table:
    """Convert a result to an Arrow table with timestamps cast to epoch microseconds."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    return pa.table(columns, names=table.column_names)


def in_order(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def to_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as sorted tuples, with timestamps as epoch microseconds."""
    return in_order(zip(*(column.to_pylist() for column in plain(result).columns)))


def assert_rows_equal(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that two sorted row lists are equal within floating-point tolerance."""

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that two results have the same schema and rows, ignoring row order."""
    actual, expected = plain(actual), plain(expected)
    assert actual.schema == expected.schema, f"{actual.schema}\n!=\n{expected.schema}"
    assert_rows_equal(to_sorted_rows(actual), to_sorted_rows(expected))


def create_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from rows whose timestamps are epoch microseconds."""
    return spark.createDataFrame(arrow_table(rows, schema))


def default_options(name: str) -> RunOptions | None:
    """Return a job's default run options, or None for a batch-only report."""
    parameter = inspect.signature(JOBS[name]).parameters.get("options")
    return parameter and parameter.default


class Deployment:
    """Test harness that appends input and reruns a job with the same data and output directories."""

    def __init__(self, spark: SparkSession, root: Path, name: str, **parameters):
        self.spark = spark
        self.data = root / "data"
        self.output = root / "output"
        self.name = name
        self._job = JOBS[name]
        self._parameters = parameters

    def feed(self, table: str, rows: list[tuple]) -> "Deployment":
        write_table(self.data, table, rows)
        return self

    def run(self, mode: Mode = Mode.DRAIN, **options) -> DataFrame:
        run_options = RunOptions(
            str(self.output), mode, **{"second_sink": None, **options}
        )
        return self._job(self.spark, str(self.data), run_options, **self._parameters)

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(str(self.output / name))

    def messages(self) -> list[str]:
        published_df = read_published_messages(SharedPath(self.spark, str(self.output)))
        return sorted(row.value for row in published_df.collect())

    def stragglers(self, column: str = "arrival_ts") -> list:
        """Return the sorted distinct values of `column` in the quarantined late rows."""
        if not any(self.output.glob("stragglers/batch-*")):
            return []
        return sorted(
            {
                row[0]
                for row in to_sorted_rows(
                    self.table("stragglers/batch-*").select(column)
                )
            }
        )

    @contextmanager
    def live(self, **options) -> Iterator[None]:
        """Run the job in live mode on a background thread until the context exits."""
        with ThreadPoolExecutor(1) as pool:
            future = pool.submit(self.run, Mode.LIVE, **options)
            try:
                wait_for(lambda: self.spark.streams.active or future.done())
                yield
            finally:
                for query in self.spark.streams.active:
                    query.stop()
                future.result()


def wait_for(condition: Callable[[], object], timeout_seconds: int = 90) -> None:
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline, "timed out"
        time.sleep(0.2)
