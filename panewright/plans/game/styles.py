"""Player segmentation by playing style using k-means clustering."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit

from panewright.operators.transforms import drop_null_rows
from panewright.sources.tables import BATTLE_HISTORY
from panewright.storage import cut_lineage


def player_styles(
    spark: SparkSession, data_dir: str, styles: int = 4, min_wins: int = 5
) -> DataFrame:
    """Cluster players on the scoring features: battle duration, weapon rank and cross-map share.

    Styles are k-means clusters of the three features, each scaled to unit variance.
    """
    required_cols = (
        "player_id",
        "winner_rank",
        "winner_map",
        "loser_map",
        "battle_time",
    )
    battles = drop_null_rows(BATTLE_HISTORY.load(spark, data_dir), *required_cols)
    features = {
        "mean_battle_time": col("battle_time"),
        "mean_rank": col("winner_rank"),
        "apart_share": (col("winner_map") != col("loser_map")).cast("int"),
    }
    feature_means = [avg(expr).alias(name) for name, expr in features.items()]
    players = battles.groupBy("player_id").agg(count("*").alias("wins"), *feature_means)
    players = cut_lineage(players.where(col("wins") >= min_wins))
    if len(players.select(*features).distinct().take(2)) < 2:
        return players.withColumn("style", lit(0))

    stages = [
        VectorAssembler(inputCols=list(features), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        KMeans(k=styles, predictionCol="style", maxIter=100, tol=0.005, seed=0),
    ]
    return (
        Pipeline(stages=stages)
        .fit(players)
        .transform(players)
        .select(*players.columns, "style")
    )
