"""File-level validation that loads valid sales files and quarantines invalid ones."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from panewright.plans.retail.sales import CITIES
from panewright.sources import records
from panewright.sources.text_files import STORE_FILES, is_first_line, split_lines
from panewright.streaming.job import Job
from panewright.streaming.options import BATCH_OPTIONS, RunOptions


class FileValidationError(ValueError):
    """Raised in strict mode when one or more files fail validation."""


def summarize_file_validation(
    blocks: DataFrame, cities: Sequence[str] = CITIES
) -> DataFrame:
    """Count, per file, the lines a profit job for `cities` would select and those it would fail on."""
    is_data_line = ~is_first_line()
    is_fatal = is_data_line & records.is_fatal_sale_line(cities)
    metrics = {
        "n_lines": count_if(is_data_line),
        "n_selected": count_if(is_data_line & col("store_location").isin(*cities)),
        "n_fatal": count_if(is_fatal),
    }
    block_keys = ["file_name", "offset"]
    block_stats = (
        records.parse_sale_lines(split_lines(blocks))
        .groupBy(*block_keys)
        .agg(
            *(metric.alias(name) for name, metric in metrics.items()),
            count("*").alias("length"),
            F.min(when(is_fatal, col("index") + 1)).alias("first_fatal"),
        )
    )
    cumulative_window = Window.partitionBy("file_name").orderBy("offset")
    lines_before = F.sum("length").over(cumulative_window) - col("length")
    # Union with the input blocks so that empty files also get a validation result.
    return (
        block_stats.unionByName(blocks.select(*block_keys), allowMissingColumns=True)
        .withColumn("first_fatal", lines_before + col("first_fatal"))
        .groupBy("file_name")
        .agg(
            *(coalesce(F.sum(name), lit(0)).alias(name) for name in metrics),
            F.min("first_fatal").alias("first_fatal_line"),
        )
        .withColumn("accepted", col("n_fatal") == 0)
    )


def file_validation_gate(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = BATCH_OPTIONS,
    cities: Sequence[str] = CITIES,
) -> DataFrame:
    """Validate every sales file, load the valid ones and quarantine invalid files in full.

    Writes the `verdicts`, `quarantine` and `sales` tables, and returns `verdicts`. In strict mode,
    any rejected file raises `FileValidationError` before sales are loaded.
    """
    job = Job(spark, data_dir, options)
    files = job.load(replace(STORE_FILES, list_empty=True)).drop("modified")
    validation_results = summarize_file_validation(files, cities)
    job.add_table("verdicts", validation_results)
    validation_results = job.read_table("verdicts", like=validation_results)

    rejected = validation_results.where(~col("accepted")).select("file_name")
    job.add_table("quarantine", files.join(rejected, "file_name", "left_semi"))
    if options.strict and not rejected.isEmpty():
        raise FileValidationError(
            f"{rejected.count()} files were refused; see {job.folder.uri}"
        )
    valid_lines = split_lines(
        files.join(rejected, "file_name", "left_anti"), skip_header=True
    )
    job.add_table(
        "sales", records.sales(valid_lines, cities, strict=True).drop("offset", "index")
    )
    return validation_results
