"""Price elasticity and profit forecasting models fitted on the sales archive."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lag,
    lit,
    log,
    percentile_approx,
    regr_slope,
    when,
)

from panewright.functions.general import median_of
from panewright.operators import combiners
from panewright.operators.transforms import drop_null_rows
from panewright.operators.windows import Tumbling, window_aggregate
from panewright.plans.retail.sales import prepare_archived_sales
from panewright.sources import records
from panewright.sources.tables import STORE_HISTORY, STORE_MESSAGES
from panewright.storage import SharedPath, load_or_build
from panewright.streaming.job import Job
from panewright.streaming.options import BATCH_OPTIONS, RunOptions

FORECAST_WINDOW = Tumbling(100)

# Prior weight of the chain-wide median, as an equivalent number of store windows.
CHAIN_WEIGHT = 1

# Lookback for a store's rolling median over live windows, and that median's weight in the forecast.
RECENT_WINDOWS = 3
RECENT_WEIGHT = 0.2


def price_response(spark: SparkSession, data_dir: str, min_rows: int = 30) -> DataFrame:
    """Estimate price elasticity per product by OLS regression of log quantity on log price."""
    sales = drop_null_rows(STORE_HISTORY.load(spark, data_dir), "product_id")
    sales = sales.where((col("pieces_sold") > 0) & (col("sell_price") > 0))
    log_quantity = log("pieces_sold")
    log_price = log("sell_price")
    is_constant_quantity = F.min("pieces_sold") == F.max("pieces_sold")
    slope = when(is_constant_quantity, 0.0).otherwise(
        regr_slope(log_quantity, log_price)
    )
    coefficients = sales.groupBy("product_id").agg(
        count("*").alias("n_rows"),
        slope.alias("elasticity"),
        (avg(log_quantity) - slope * avg(log_price)).alias("intercept"),
        (F.min("sell_price") < F.max("sell_price")).alias("price_varies"),
    )
    return coefficients.where(col("price_varies") & (col("n_rows") >= min_rows)).drop(
        "price_varies"
    )


def fit_profit_levels(window_profits: DataFrame) -> DataFrame:
    """Compute median window profit per store, plus the chain-wide median under a null `store_id`.

    Medians minimise absolute error and are robust to rare sales with extreme quantities.
    """
    return window_profits.rollup("store_id").agg(
        percentile_approx("profit", 0.5).cast("double").alias("level"),
        count("*").alias("n_windows"),
    )


def forecast_profit(window_profits: DataFrame, levels: DataFrame) -> DataFrame:
    """Add a `forecast` per window, using only the fitted levels and the store's earlier windows."""
    chain_row = levels.where(isnull("store_id")).first()
    chain_level = lit(chain_row.level if chain_row else 0.0)
    n_windows = col("n_windows")
    smoothed_level = (col("level") * n_windows + chain_level * CHAIN_WEIGHT) / (
        n_windows + CHAIN_WEIGHT
    )
    baseline = coalesce(smoothed_level, chain_level)

    window_spec = Window.partitionBy("store_id").orderBy("window_start")
    lagged_profits = [
        lag("profit", i).over(window_spec) for i in range(1, RECENT_WINDOWS + 1)
    ]
    rolling_median = when(isnotnull(lagged_profits[-1]), median_of(lagged_profits))
    forecast = baseline + RECENT_WEIGHT * (
        coalesce(rolling_median, baseline) - baseline
    )
    return window_profits.join(levels, "store_id", "left").select(
        "store_id", "window_start", "profit", forecast.alias("forecast")
    )


def store_profit_forecast(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = BATCH_OPTIONS,
    model_path: str = "",
) -> DataFrame:
    """Publish actual and forecast profit per store for each 100-second window of the live feed.

    The model is loaded from `model_path`, or fitted and saved there if missing, so it can be shared
    across runs. The path defaults to `model` in the output folder.
    """
    job = Job(spark, data_dir, options)

    def aggregate_profit(sales: DataFrame) -> DataFrame:
        measures = {"profit": combiners.total("profit")}
        return window_aggregate(sales, ["store_id"], FORECAST_WINDOW, measures)

    archived_sales = prepare_archived_sales(job.load(STORE_HISTORY), "store_id")
    model_dir = SharedPath(spark, model_path) if model_path else job.folder / "model"
    levels = load_or_build(
        model_dir, lambda: fit_profit_levels(aggregate_profit(archived_sales))
    )
    live_sales = records.sales(job.load(STORE_MESSAGES), strict=options.strict)
    return job.publish(forecast_profit(aggregate_profit(live_sales), levels))
