"""Watermark delay calculation for message files that are read out of arrival order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, when

from panewright.functions.clock import ARRIVAL_COL, MICROS_PER_SECOND, micros_between


def compute_watermark_delay(df: DataFrame) -> int:
    """Return the watermark delay, in seconds, needed to stream the files of `df` without data loss.

    A file stream orders files by modification time and breaks ties arbitrarily. The global sort
    here covers at most one row per file, so it is no larger than the stream's own file listing.
    """
    modified = col("_metadata.file_modification_time").alias("modified")
    arrival_ranges = df.groupBy(modified).agg(
        F.min(ARRIVAL_COL).alias("first"),
        F.max(ARRIVAL_COL).alias("last"),
        (F.min("_metadata.file_path") != F.max("_metadata.file_path")).alias("tied"),
    )
    preceding = Window.orderBy("modified").rowsBetween(Window.unboundedPreceding, -1)
    max_arrival = greatest(
        F.max("last").over(preceding), when(col("tied"), col("last"))
    )
    max_lag = (
        arrival_ranges.select(micros_between("first", max_arrival).alias("lag"))
        .agg(F.max("lag"))
        .first()[0]
    )
    return max(max_lag or 0, 0) // MICROS_PER_SECOND + 1
