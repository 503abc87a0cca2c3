"""Content-based routing of a shared topic into separate sales and battle feeds."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from panewright.functions.clock import ARRIVAL_COL, SEQ_COL
from panewright.sources import records
from panewright.sources.tables import SHARED_TOPIC, from_broker_records
from panewright.streaming.job import Job
from panewright.streaming.options import DEFAULT_OPTIONS, RunOptions

# Destination path for each route, relative to the output directory.
ROUTES = {
    "battle": "battle_messages.parquet",
    "store": "store_messages.parquet",
    "rejected": "quarantine",
}


def with_route(messages: DataFrame) -> DataFrame:
    """Add a `route` column based only on the payload. Lines matching both layouts go to `battle`."""

    def flag_matches(
        df: DataFrame, layout: records.RecordLayout, flag_col: str
    ) -> DataFrame:
        is_well_formed = isnull("reject_reason").alias(flag_col)
        return records.parse_lines(df, layout).select(*df.columns, is_well_formed)

    flagged = flag_matches(
        flag_matches(messages, records.BATTLE_LAYOUT, "_battle"),
        records.SALE_LAYOUT,
        "_sale",
    )
    route = (
        when(col("_battle"), "battle").when(col("_sale"), "store").otherwise("rejected")
    )
    return flagged.select(route.alias("route"), *messages.columns)


def route_shared_topic(
    spark: SparkSession, data_dir: str, options: RunOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Route the broker records of a shared topic to a sales feed, a battle feed or quarantine.

    The topic can be read through any connector, and the output can be used as the data directory
    of any live job. In the written feeds, `seq` also encodes the source partition to stay unique.
    Returns the union of all three outputs, with the original record offset as `seq`.
    """
    job = Job(spark, data_dir, options)
    routed = with_route(
        from_broker_records(job.read(SHARED_TOPIC), "partition", "offset")
    )

    def split_by_route(batch: DataFrame) -> dict[str, DataFrame]:
        return {
            path: batch.where(col("route") == route) for route, path in ROUTES.items()
        }

    return reduce(DataFrame.union, job.split(routed, split_by_route).values()).select(
        "route",
        col("partition").alias("source_partition"),
        col("offset").alias(SEQ_COL),
        ARRIVAL_COL,
        "value",
    )
