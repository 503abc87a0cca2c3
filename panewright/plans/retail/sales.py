"""Shared window definitions and live and archived sales helpers for the retail jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from panewright.functions.clock import ARRIVAL_COL, SEQ_COL
from panewright.functions.scoring import sale_profit
from panewright.operators import combiners
from panewright.operators.transforms import drop_null_rows
from panewright.operators.windows import Session, Sliding, Tumbling
from panewright.sources import records
from panewright.sources.tables import STORE_MESSAGES
from panewright.streaming.job import Job

# Default cities and window definitions for published profit.
CITIES = ("Bangalore", "Mumbai")
STORE_WINDOW = Tumbling(20)
STORE_SLIDING_WINDOW = Sliding(30, 10)
PRODUCT_SESSION = Session(3)

# Consumers use these labels to distinguish product results from store results.
PRODUCT_LABEL = "Product Profit"
STORE_LABEL = "Store Profit"


def read_live_sales(job: Job, cities: Sequence[str] | None = None) -> DataFrame:
    """Read valid sales from the message stream, add `profit` and optionally filter by `cities`."""
    return records.sales(job.read(STORE_MESSAGES), cities, job.options.strict)


def prepare_archived_sales(history: DataFrame, *required_cols: str) -> DataFrame:
    """Drop archived sales with nulls in `required_cols` or the profit inputs, then add `profit`."""
    valid_sales = drop_null_rows(
        history, *required_cols, "pieces_sold", "buy_rate", "sell_price"
    )
    return valid_sales.withColumn("profit", sale_profit())


def select_pane_input(sales: DataFrame, *columns: str) -> DataFrame:
    """Select only `columns`, `profit` and the arrival-order columns to keep state small."""
    return sales.select(*dict.fromkeys([SEQ_COL, ARRIVAL_COL, *columns, "profit"]))


def count_and_profit() -> dict[str, combiners.Combiner]:
    """Return the `n_rows` and `profit` measures."""
    return {"n_rows": combiners.count(), "profit": combiners.total("profit")}
