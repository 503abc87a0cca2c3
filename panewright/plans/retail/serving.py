"""Serving tables backfilled from the sales archive and updated incrementally from the live stream.

Each is stored under `table` in the output directory. Late sales are never dropped.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, when

from panewright.functions.clock import ARRIVAL_COL, add_seconds, to_utc_date
from panewright.operators import combiners
from panewright.operators.combiners import Combiner, Measures
from panewright.operators.sessions import (
    label_sessions,
    merge_fragments,
    build_session_fragments,
    finalize_sessions,
)
from panewright.operators.windows import window_aggregate
from panewright.plans.retail.sales import (
    CITIES,
    PRODUCT_SESSION,
    STORE_WINDOW,
    prepare_archived_sales,
    read_live_sales,
)
from panewright.sources.tables import STORE_HISTORY
from panewright.storage import cached
from panewright.streaming.job import Job
from panewright.streaming.keyed_table import DELETED, KeyedTable, distinct_partitions
from panewright.streaming.options import DEFAULT_OPTIONS, RunOptions

OVERNIGHT = "overnight"


def store_profit_upsert(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = DEFAULT_OPTIONS,
    cities: Sequence[str] = CITIES,
) -> DataFrame:
    """Upsert store profit per 20-second event-time window into a serving table."""
    job = Job(spark, data_dir, options)

    def build_measures(is_live: bool) -> Measures:
        return {
            **_measures(is_live),
            "last_arrival_ts": combiners.greatest(ARRIVAL_COL),
        }

    def aggregate_sales(sales: DataFrame, is_live: bool) -> DataFrame:
        return window_aggregate(
            sales, ["store_id"], STORE_WINDOW, build_measures(is_live), "event_ts"
        )

    def upsert_batch(sales: DataFrame, batch_id: int) -> None:
        table.accumulate(
            batch_id, aggregate_sales(sales, is_live=True), build_measures(is_live=True)
        )

    table = KeyedTable(
        job.folder / "table",
        ["store_id", "window_start", "window_end"],
        _day_partition(),
    )
    table.create_if_missing(
        aggregate_sales(_read_archive(job, "store_id", cities), is_live=False)
    )
    job.add_sink(
        "merge",
        read_live_sales(job, cities).select(*_columns("store_id")),
        upsert_batch,
    )
    job.run()
    return table.read()


def product_session_merge(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = DEFAULT_OPTIONS,
    cities: Sequence[str] = CITIES,
) -> DataFrame:
    """Maintain a table of event-time product sessions, extending or merging them as sales arrive."""
    job = Job(spark, data_dir, options)
    keys, gap = ["product_id"], PRODUCT_SESSION.gap

    def merge_batch(sales: DataFrame, batch_id: int) -> None:
        with cached(
            build_session_fragments(sales, keys, gap, _measures(True), "event_ts")
        ) as new_fragments:
            bounds = [add_seconds("first_ts", -gap), add_seconds("last_ts", gap)]
            days = array(
                *(to_utc_date(bound).cast("string") for bound in bounds), lit(OVERNIGHT)
            )
            partitions = distinct_partitions(new_fragments, explode(days))
            table.merge(
                batch_id,
                lambda existing: compute_session_changes(existing, new_fragments),
                partitions,
            )

    table = KeyedTable(
        job.folder / "table", [*keys, "window_start", "window_end"], _day_partition()
    )
    archive = _read_archive(job, "product_id", cities)
    table.create_if_missing(
        window_aggregate(archive, keys, PRODUCT_SESSION, _measures(False), "event_ts")
    )
    job.add_sink(
        "merge",
        read_live_sales(job, cities).select(*_columns("product_id")),
        merge_batch,
    )
    job.run()
    return table.read()


def compute_session_changes(existing: DataFrame, new_fragments: DataFrame) -> DataFrame:
    """Return upserts for new or updated sessions and deletes for the sessions they supersede."""
    keys = ["product_id"]
    gap = PRODUCT_SESSION.gap
    measures = _measures(True)
    bounds = new_fragments.groupBy(*keys).agg(
        F.min("first_ts").alias("earliest"),
        add_seconds(F.max("last_ts"), gap).alias("latest"),
    )
    merge_candidates = (
        existing.join(bounds, keys)
        .where(col("window_end") > col("earliest"))
        .where(col("window_start") < col("latest"))
        .select(
            *keys,
            col("window_start").alias("first_ts"),
            add_seconds("window_end", -gap).alias("last_ts"),
            *measures,
            lit(False).alias("is_fresh"),
        )
    )
    fragments = merge_candidates.unionByName(
        new_fragments.withColumn("is_fresh", lit(True))
    )

    merge_measures = {**measures, "is_fresh": combiners.greatest("is_fresh")}
    n_new = new_fragments.count()
    sessions = merge_fragments(fragments, keys, gap, merge_measures, n_new).where(
        "is_fresh"
    )
    upserts = finalize_sessions(sessions, keys, gap, measures).withColumn(
        DELETED, lit(False)
    )
    session_last_ts = F.max("last_ts").over(Window.partitionBy(*keys, "session_start"))
    bounds_changed = (col("first_ts") != col("session_start")) | (
        col("last_ts") != session_last_ts
    )
    superseded = label_sessions(fragments, keys, gap, n_new).withColumn(
        "has_grown", bounds_changed
    )
    superseded = finalize_sessions(
        superseded.where("has_grown AND NOT is_fresh"), keys, gap, measures
    )
    return upserts.unionByName(superseded.withColumn(DELETED, lit(True)))


def _day_partition() -> Column:
    """Return a window's partition value: its UTC date, or `OVERNIGHT` if it ends on a later date."""
    day = to_utc_date("window_start")
    return when(day == to_utc_date("window_end"), day.cast("string")).otherwise(
        OVERNIGHT
    )


def _columns(key_col: str) -> list[str]:
    return [ARRIVAL_COL, key_col, "event_ts", "profit"]


def _read_archive(job: Job, key_col: str, cities: Sequence[str]) -> DataFrame:
    history = job.load(STORE_HISTORY).where(col("store_location").isin(*cities))
    return prepare_archived_sales(history, key_col, "event_ts")


def _measures(is_live: bool) -> Measures:
    return {
        "n_rows": combiners.count(),
        "n_live": Combiner(lit(is_live).cast("long"), F.sum),
        "profit": combiners.total("profit"),
    }
