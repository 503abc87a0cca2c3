"""Jobs that forward messages without parsing their payloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct

from panewright.functions.clock import ARRIVAL_COL, SEQ_COL
from panewright.operators import combiners
from panewright.operators.combiners import Combiner
from panewright.operators.windows import Session
from panewright.sources.tables import BATTLE_MESSAGES, STORE_MESSAGES
from panewright.streaming.carry import BatchState
from panewright.streaming.incremental import (
    emit_closed_sessions,
    deduplicate_deliveries,
)
from panewright.streaming.job import Job
from panewright.streaming.options import DEFAULT_OPTIONS, RunOptions


def relay(
    spark: SparkSession, data_dir: str, options: RunOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Copy each sales message to `messages` in the output directory, byte for byte, exactly once."""
    job = Job(spark, data_dir, options)
    messages = job.read(STORE_MESSAGES)
    job.add_table("messages", messages)
    job.run()
    return job.read_table("messages", like=messages)


def suppress_resends(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = DEFAULT_OPTIONS,
    timeout: int = 10,
) -> DataFrame:
    """Relay the battle feed, deduplicating messages that producers resend after a timeout.

    Identical payloads less than `timeout` seconds apart form a session. The first message is kept,
    and `n_resends` counts the rest. Redeliveries of the same `seq` do not count as resends.
    """

    def process_batch(deliveries: DataFrame, state: BatchState) -> DataFrame:
        measures = {
            "first": Combiner(struct(ARRIVAL_COL, SEQ_COL), F.min),
            "n": combiners.count(),
        }
        messages = deduplicate_deliveries(deliveries, state, memory=timeout)
        sessions = emit_closed_sessions(
            messages, state, ["value"], Session(timeout), measures
        )
        n_resends = (col("n") - 1).alias("n_resends")
        return sessions.select(
            f"first.{SEQ_COL}", f"first.{ARRIVAL_COL}", "value", n_resends
        )

    job = Job(spark, data_dir, options)
    deliveries = job.read(BATTLE_MESSAGES).where(isnotnull("value"))
    return job.publish_steps(deliveries, process_batch, Session(timeout).closing())
