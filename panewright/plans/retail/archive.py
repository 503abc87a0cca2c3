"""Sales count and profit over the archive, with a configurable key, time column and window."""

from pyspark.sql import DataFrame, SparkSession

from panewright.functions.clock import ARRIVAL_COL
from panewright.operators.windows import Session, Sliding, Tumbling, window_aggregate
from panewright.plans.retail.sales import (
    PRODUCT_SESSION,
    STORE_SLIDING_WINDOW,
    STORE_WINDOW,
    prepare_archived_sales,
    count_and_profit,
)
from panewright.sources.tables import STORE_HISTORY


def tumbling_window(
    spark: SparkSession,
    data_dir: str,
    key: str = "store_id",
    time_col: str = ARRIVAL_COL,
    size: int = STORE_WINDOW.size,
) -> DataFrame:
    """Aggregate archived sales count and profit by `key` in tumbling windows of `size` seconds.

    Even a hot key produces at most one row per window, so the output is safe to sort per key.
    """
    return _profit(spark, data_dir, key, time_col, Tumbling(size))


def sliding_window(
    spark: SparkSession,
    data_dir: str,
    key: str = "store_id",
    time_col: str = ARRIVAL_COL,
    size: int = STORE_SLIDING_WINDOW.size,
    period: int = STORE_SLIDING_WINDOW.period,
) -> DataFrame:
    """Aggregate archived sales by `key` in `size`-second windows sliding every `period` seconds."""
    return _profit(spark, data_dir, key, time_col, Sliding(size, period))


def session_window(
    spark: SparkSession,
    data_dir: str,
    key: str = "product_id",
    time_col: str = ARRIVAL_COL,
    gap: int = PRODUCT_SESSION.gap,
) -> DataFrame:
    """Aggregate archived sales by `key` in sessions that close after `gap` seconds of inactivity."""
    return _profit(spark, data_dir, key, time_col, Session(gap))


def _profit(
    spark: SparkSession,
    data_dir: str,
    key: str,
    time_col: str,
    window: Sliding | Session,
) -> DataFrame:
    sales = prepare_archived_sales(STORE_HISTORY.load(spark, data_dir), key)
    return window_aggregate(sales, [key], window, count_and_profit(), time_col)
