"""Deduplication of redelivered messages in streaming aggregations."""

from pyspark.sql import Column
from pyspark.sql.functions import shiftright

from panewright.functions.clock import SEQ_COL

_RANGE_BITS = 14


def seq_range() -> Column:
    """Return a grouping key that buckets up to 16,384 distinct messages with their duplicates.

    This makes a `collect_set` per window and range exact and bounded. It deduplicates before the
    shuffle and needs one state entry per range, whereas `dropDuplicates` needs one per message.
    """
    return shiftright(SEQ_COL, _RANGE_BITS).alias("seq_range")
