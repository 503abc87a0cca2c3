"""Sessionization of an arbitrary events table."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from panewright.functions.clock import MINUTE
from panewright.operators import combiners
from panewright.operators.transforms import drop_null_rows
from panewright.operators.windows import Session, window_aggregate
from panewright.sources.tables import EVENTS


def event_sessions(
    events: DataFrame, key: str, time_col: str, measure: str, gap: int
) -> DataFrame:
    """Compute count, sum and mean per key and session. Non-finite values affect only the count."""
    finite_value = when(F.abs(measure) < math.inf, col(measure))
    measures = {
        "n_events": combiners.count(),
        "total_value": combiners.total("_finite"),
        "mean_value": combiners.mean("_finite"),
    }
    keyed_events = drop_null_rows(events, key).withColumn("_finite", finite_value)
    return window_aggregate(keyed_events, [key], Session(gap), measures, time_col)


def user_event_sessions(
    spark: SparkSession,
    data_dir: str,
    key: str = "user_id",
    time_col: str = "ts",
    measure: str = "value",
    gap: int = 30 * MINUTE,
) -> DataFrame:
    """Sessionize the `events` table, by default per user with a 30-minute inactivity gap."""
    return event_sessions(EVENTS.load(spark, data_dir), key, time_col, measure, gap)
