"""Input table definitions with explicit schemas, for batch and streaming reads."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, shiftleft
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from panewright.storage import SharedPath

MESSAGE_SCHEMA = "seq bigint, arrival_ts timestamp, value binary"
BROKER_SCHEMA = "partition int, offset bigint, timestamp timestamp, value binary"

# Broker offsets are only unique within a partition, so the low bits of `seq` store the partition.
PARTITION_BITS = 16

# By default, a file stream skips files that are much older than its newest file.
_NO_AGE_LIMIT = "36500d"


@dataclass(frozen=True)
class Connector:
    """A Spark data source format, such as `kafka`, `orc` or `json`, and its options."""

    format: str
    options: Mapping[str, str] = field(default_factory=dict)

    def open(
        self, reader: DataFrameReader | DataStreamReader, schema: str
    ) -> DataFrame:
        """Load the columns in `schema`. File sources need the schema; brokers define their own."""
        reader = reader.format(self.format).options(**self.options)
        df = (reader.schema(schema) if "path" in self.options else reader).load()
        return df.select(*StructType.fromDDL(schema).names)


@dataclass(frozen=True)
class Table:
    """A Parquet table stored as the file or folder `<name>.parquet` in a data folder."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        return f"{data_dir.rstrip('/')}/{self.name}.parquet"

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from `data_dir` as a batch DataFrame."""
        return self.read(spark, self.path(data_dir))

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(path, recursiveFileLookup=True)

    def read_stream(
        self,
        spark: SparkSession,
        path: str,
        files_per_batch: int | None = None,
        bytes_per_batch: int | None = None,
    ) -> DataFrame:
        """Stream the files at `path`, including files added later."""
        reader = spark.readStream.options(
            **stream_options(files_per_batch, bytes_per_batch)
        )
        return reader.schema(self.schema).parquet(stream_path(spark, path))

    def unreadable(self, path: SharedPath) -> list[str]:
        """List the entries at `path` that may contain input but are skipped by the reader."""
        return []

    def connect(
        self, reader: DataFrameReader | DataStreamReader, source: Connector
    ) -> DataFrame:
        """Read the table from `source` instead of its Parquet files."""
        return source.open(reader, self.schema)


@dataclass(frozen=True)
class MessageTable(Table):
    """A feed of raw messages. A connector delivers them as broker records."""

    schema: str = MESSAGE_SCHEMA

    def connect(
        self, reader: DataFrameReader | DataStreamReader, source: Connector
    ) -> DataFrame:
        return from_broker_records(source.open(reader, BROKER_SCHEMA))


def stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob, since file streams only accept folders and globs."""
    if not SharedPath(spark, path).is_file():
        return path
    folder, separator, name = path.rpartition("/")
    return f"{folder}{separator}{{{name}}}"


def stream_options(
    files_per_batch: int | None, bytes_per_batch: int | None
) -> dict[str, str]:
    """Build file stream options that pick up every file, regardless of how late it arrives."""
    options = {"maxFileAge": _NO_AGE_LIMIT, "recursiveFileLookup": "true"}
    if files_per_batch:
        options["maxFilesPerTrigger"] = str(files_per_batch)
    elif bytes_per_batch:
        options["maxBytesPerTrigger"] = str(bytes_per_batch)
    return options


def from_broker_records(records: DataFrame, *keep: str) -> DataFrame:
    """Map Kafka's `partition`, `offset`, `timestamp` and `value` columns to the message schema."""
    seq = shiftleft(col("offset").cast("long"), PARTITION_BITS) + col("partition")
    return records.select(
        seq.alias("seq"), col("timestamp").alias("arrival_ts"), "value", *keep
    )


STORE_MESSAGES = MessageTable("store_messages")
BATTLE_MESSAGES = MessageTable("battle_messages")

# Records from a topic that carries both feeds, and the text messages published by the profit jobs.
SHARED_TOPIC = Table("shared_topic", BROKER_SCHEMA)
PROFIT_MESSAGES = Table("profit_messages", "value string")

STORE_HISTORY = Table(
    "store_history",
    """
    seq bigint, arrival_ts timestamp, store_id string, store_location string, product_id string,
    product_category string, pieces_sold bigint, buy_rate bigint, sell_price bigint,
    event_ts timestamp
    """,
)

BATTLE_HISTORY = Table(
    "battle_history",
    """
    seq bigint, arrival_ts timestamp, game_id string,
    player_id string, player_name string, team_id string, team_name string,
    weapon string, winner_rank bigint, winner_map string,
    loser_id string, loser_name string, loser_team_id string, loser_team_name string,
    loser_weapon string, loser_rank bigint, loser_map string, battle_time bigint
    """,
)

# `ts` is stored without a time zone. Declaring it as `timestamp` makes Spark read it as UTC.
EVENTS = Table(
    "events",
    "event_id bigint, ts timestamp, user_id bigint, event_type string, value double, props string",
)
