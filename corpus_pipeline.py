"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages
except the last preserve the input columns. Stages process full texts and return an empty result
for empty input. Null and duplicate row handling is documented on each stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from panewright.llm import line_dedup, mixing, near_dedup, quality, queries
from panewright.llm.frames import Workspace, materialize, unique_column_name


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Keep all rows if there are no labels.

    Each row is scored on its text alone. Null and empty texts get the mean label as their score.
    """
    score_col = unique_column_name(docs, "score")
    model = queries.train_quality_model(spark, docs, sf_dir)
    scored_df = quality.score_quality(docs, model, score_col=score_col)
    return scored_df.where(col(score_col) >= queries.QUALITY_THRESHOLD).drop(score_col)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, update `n_chars`, and drop documents left blank as a result.

    Unchanged documents are kept, even if null or empty. Duplicate rows get identical results.
    """
    deduped_df = line_dedup.dedup_lines(
        docs.select("doc_id", "text", struct("*").alias("row"))
    )
    is_unchanged = col("n_lines_removed") == 0
    columns = {name: col("row")[name] for name in docs.columns} | {"text": col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = when(is_unchanged, columns["n_chars"]).otherwise(
            length("text")
        )
    filtered_df = deduped_df.where(is_unchanged | col("text").rlike(r"\S"))
    return filtered_df.select(*(column.alias(name) for name, column in columns.items()))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each group of documents that share 80% of their five-word shingles.

    Keeps one row per id. Texts without words never match; rows with a null id are dropped.
    """
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources, weighted by the square root of their size, until one is exhausted.

    Rows are returned in mix order, so each output file has the target weights.
    Null is treated as its own source, and every row counts as a document regardless of id or text.
    """
    return mixing.mix_sources(docs, mixing.compute_temperature_weights(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row as packed token ids, with checksums. Null and empty texts have no tokens."""
    return queries.tokenize_documents(docs)


STAGES = [
    ("quality", keep_quality),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with Workspace(spark) as workspace:
        for stage in intermediate_stages:
            docs = workspace.save(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
