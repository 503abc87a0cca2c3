"""Market basket analysis: frequent product pairs and their lift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, struct

from panewright.operators.sessions import as_fragments, assign_sessions
from panewright.plans.retail.sales import PRODUCT_SESSION
from panewright.sources.tables import STORE_HISTORY
from panewright.storage import cut_lineage


def products_sold_together(
    spark: SparkSession,
    data_dir: str,
    gap: int = PRODUCT_SESSION.gap,
    min_baskets: int = 3,
    one_basket_in: int = 1000,
) -> DataFrame:
    """Return frequent product pairs with their lift.

    A pair must occur in at least `min_baskets` baskets with support of at least 1 / `one_basket_in`.
    A basket is an event-time session of one store's sales less than `gap` seconds apart. A pair
    cannot be more frequent than either product, so rare products are pruned before the self-join.
    """
    is_valid_sale = (
        (col("store_id") != "") & (col("product_id") != "") & (col("pieces_sold") > 0)
    )
    sales = STORE_HISTORY.load(spark, data_dir).where(
        is_valid_sale & isnotnull("event_ts")
    )
    sales = as_fragments(sales.select("store_id", "product_id", "event_ts"), "event_ts")
    basket_key = struct("store_id", "first_ts").alias("basket")
    items = assign_sessions(sales, ["store_id"], gap).select(basket_key, "product_id")
    items = cut_lineage(items.distinct())

    n_baskets = lit(items.select("basket").distinct().count()).cast("long")
    has_min_support = (col("count") >= min_baskets) & (
        col("count") * one_basket_in >= n_baskets
    )
    frequent_products = cut_lineage(
        items.groupBy("product_id").count().where(has_min_support)
    )
    pruned_items = items.join(frequent_products, "product_id", "semi").select(
        "basket", "product_id"
    )
    # Pairs are partially aggregated in the same stage as the join, so only counts are shuffled.
    left, right = (
        pruned_items.toDF("basket", name) for name in ("product_a", "product_b")
    )
    pairs = (
        left.join(right, "basket")
        .where(col("product_a") < col("product_b"))
        .drop("basket")
    )
    frequent_pairs = pairs.groupBy(*pairs.columns).count().where(has_min_support)
    return (
        frequent_pairs.join(frequent_products.toDF("product_a", "n_a"), "product_a")
        .join(frequent_products.toDF("product_b", "n_b"), "product_b")
        .select(
            *pairs.columns,
            col("count").alias("n_together"),
            "n_a",
            "n_b",
            n_baskets.alias("n_baskets"),
            (col("count") / col("n_a") * n_baskets / col("n_b")).alias("lift"),
        )
    )
