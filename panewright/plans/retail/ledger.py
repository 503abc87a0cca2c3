"""A subscriber that maintains running aggregates of the messages published by the profit jobs."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull

from panewright.functions.general import evaluate_once
from panewright.functions.messages import parse_result
from panewright.operators import combiners
from panewright.plans.retail.profit import product_and_store_profit
from panewright.sources.tables import PROFIT_MESSAGES
from panewright.storage import cached, resolve_output_folder
from panewright.streaming.job import Job
from panewright.streaming.keyed_table import KeyedTable, hash_partition
from panewright.streaming.options import DEFAULT_OPTIONS, Mode, RunOptions
from panewright.streaming.sinks import BatchFolder


def update_ledger(job: Job, sections: int) -> DataFrame:
    """Aggregate `profit_messages` into `table` exactly once; write parse failures to `undecoded`."""
    keys = ["label", "result_key"]
    measures = {
        "n_messages": combiners.count(),
        "profit": combiners.total("amount"),
        "min_profit": combiners.least("amount"),
        "max_profit": combiners.greatest("amount"),
    }

    def aggregate_messages(batch_df: DataFrame) -> DataFrame:
        valid_results = batch_df.where(isnotnull("result")).select("result.*")
        return valid_results.groupBy(*keys).agg(*combiners.partial_aggregates(measures))

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            dead_letter_sink.write(
                batch_id, batch_df.where(isnull("result")).select("value")
            )
            ledger_table.accumulate(batch_id, aggregate_messages(batch_df), measures)

    messages = job.read(PROFIT_MESSAGES).select(col("value").cast("string"))
    parsed_messages = messages.withColumn(
        "result", evaluate_once(parse_result("value"))
    )
    dead_letter_sink = BatchFolder(job.folder / "undecoded")
    ledger_table = KeyedTable(
        job.folder / "table", keys, hash_partition("result_key", sections)
    )
    ledger_table.create_if_missing(aggregate_messages(job.no_rows(parsed_messages)))
    job.add_sink("book", parsed_messages, upsert_batch)
    job.run()
    return ledger_table.read()


def profit_subscriber_ledger(
    spark: SparkSession,
    data_dir: str,
    options: RunOptions = DEFAULT_OPTIONS,
    sections: int = 16,
) -> DataFrame:
    """Maintain the count, sum, min and max of the amounts published per store and product.

    To subscribe to a profit job, set the `profit_messages` source to its `messages` folder. Without
    that source or a connector, `product_and_store_profit` runs first, in the `publisher` folder.
    """
    if not (PROFIT_MESSAGES.name in options.sources or options.connector):
        if options.mode == Mode.LIVE:
            raise ValueError(
                "a live ledger needs the profit_messages of a job that runs beside it"
            )
        output_dir = resolve_output_folder(spark, options.output)
        publisher_dir = output_dir / "publisher"
        product_and_store_profit(
            spark, data_dir, replace(options, output=publisher_dir.uri)
        )
        (publisher_dir / "messages").make_folder()
        sources = {PROFIT_MESSAGES.name: (publisher_dir / "messages").uri}
        options = replace(options, output=output_dir.uri, sources=sources)
    return update_ledger(Job(spark, data_dir, options), sections)
