"""Read text files as one byte-exact record per line, using Spark's built-in file sources.

Spark's text source strips the byte order mark (BOM) and cannot identify a file's first line or a
missing trailing newline. Files are therefore read as *blocks* of complete lines, with `file_name`,
`modified`, `offset` and `content` columns, and then split into lines with built-in functions.
"""

from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    decode,
    encode,
    floor,
    left,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    url_decode,
    when,
)

from panewright.sources.tables import Table, stream_options, stream_path
from panewright.storage import SharedPath

_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# This encoding round-trips every byte as one character, so splitting preserves invalid UTF-8.
_ONE_TO_ONE = "ISO-8859-1"
_BYTE_ORDER_MARK = b"\xef\xbb\xbf"

# The text source would decompress files with these extensions, and could not split them anyway.
_PACKED = r"\.(bz2|deflate|gz|gzip|lz4|lzo|snappy|zst|zstd)$"

_LINES_PER_BLOCK = 2**16


@dataclass(frozen=True)
class FileSet(Table):
    """A folder of text files or, if the path ends in `.parquet`, an archive with one file per row.

    Folders are read recursively, and files are named by their relative path. Each file is a single
    block unless it exceeds `split_bytes`, in which case it is read by multiple tasks. Spark skips
    empty files in a folder; set `list_empty` to include them in batch reads.
    """

    schema: str = "file_name string, content binary"
    split_bytes: int = 32 * 2**20
    list_empty: bool = False
    has_header: bool = False

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        if _is_archive(path):
            return _blocks_from_archive(super().read(spark, path))
        return self._read_files(SharedPath(spark, path), [path])

    def read_stream(
        self,
        spark: SparkSession,
        path: str,
        files_per_batch: int | None = None,
        bytes_per_batch: int | None = None,
    ) -> DataFrame:
        """Stream the blocks of an archive, or the `path` of each file in a folder; see `blocks`."""
        limits = files_per_batch, bytes_per_batch
        if _is_archive(path):
            return _blocks_from_archive(super().read_stream(spark, path, *limits))
        reader = spark.readStream.format("binaryFile").schema(_LISTING_SCHEMA)
        return reader.load(stream_path(spark, path), **stream_options(*limits)).select(
            "path"
        )

    def blocks(self, batch_df: DataFrame, path: str) -> DataFrame:
        """Return a micro-batch's blocks. Collects only paths, which the stream already tracks."""
        if "content" in batch_df.columns:
            return batch_df
        folder = SharedPath(batch_df.sparkSession, path)
        file_rows = batch_df.collect()
        return self._read_files(
            folder, folder.patterns_within(row.path for row in file_rows)
        )

    def unreadable(self, path: SharedPath) -> list[str]:
        """List entries starting with `_` or `.`, which Spark skips as in-progress files."""
        return [] if _is_archive(path.uri) else path.hidden_entries()

    def _read_files(self, folder: SharedPath, paths: list[str]) -> DataFrame:
        def create_reader() -> DataFrameReader:
            return folder.spark.read.option("recursiveFileLookup", True)

        metadata = col("_metadata")
        should_split = (metadata["file_size"] > self.split_bytes) & ~metadata[
            "file_name"
        ].rlike(_PACKED)
        files = create_reader().format("binaryFile").schema(_LISTING_SCHEMA).load(paths)
        blocks = files.where(~should_split).select(
            "path",
            col("modificationTime").alias("modified"),
            "content",
            lit(0).alias("offset"),
        )
        if self.list_empty:
            blocks = blocks.unionByName(
                _find_empty_files(files), allowMissingColumns=True
            )
        blocks = blocks.union(
            _blocks_from_lines(
                create_reader().text(paths, lineSep="\n").where(should_split)
            )
        )
        file_name = _relative_name(folder).alias("file_name")
        return blocks.select(file_name, "modified", "offset", "content")


STORE_FILES = FileSet("store_files", has_header=True)
BATTLE_FILES = FileSet("battle_files")
FILES_BY_FEED = {"store": STORE_FILES, "battle": BATTLE_FILES}


def split_lines(blocks: DataFrame, skip_header: bool = False) -> DataFrame:
    """Explode blocks into lines, replacing `content` with `value` and a 0-based per-block `index`.

    Lines end at LF, CRLF or the end of the file. A trailing newline does not add an empty line.
    `value` excludes the line terminator.
    """
    block_columns = blocks.drop("content").columns
    split_df = blocks.withColumn("pieces", split(decode("content", _ONE_TO_ONE), "\n"))
    lines = split_df.withColumn("last", F.size("pieces") - 1).select(
        *block_columns, "last", posexplode("pieces").alias("index", "text")
    )
    index, text = col("index"), col("text")
    has_newline = index < col("last")
    lines = lines.where(has_newline | (text != ""))
    if skip_header:
        lines = lines.where(~is_first_line())
    stripped_text = when(
        has_newline & text.endswith("\r"), left(text, length(text) - 1)
    )
    value = encode(stripped_text.otherwise(text), _ONE_TO_ONE)
    return lines.select(*block_columns, "index", value.alias("value"))


def split_numbered_lines(blocks: DataFrame) -> DataFrame:
    """Split blocks into lines and assign a 1-based `line_number` across all blocks of each file."""
    lines = split_lines(blocks)
    block_keys = ["file_name", "offset"]
    running_window = Window.partitionBy("file_name").orderBy("offset")
    lines_before = (F.sum("count").over(running_window) - col("count")).alias(
        "lines_before"
    )
    joined_df = lines.join(
        lines.groupBy(*block_keys).count().select(*block_keys, lines_before), block_keys
    )
    line_number = col("lines_before") + col("index") + 1
    return joined_df.select(
        "file_name", "modified", line_number.alias("line_number"), "value"
    )


def is_first_line() -> Column:
    """Return a predicate for the first line of each file in the output of `split_lines`."""
    return (col("offset") == 0) & (col("index") == 0)


def _is_archive(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _blocks_from_archive(files: DataFrame) -> DataFrame:
    modified = col("_metadata.file_modification_time").alias("modified")
    return files.select(
        "file_name", modified, lit(0).cast("long").alias("offset"), "content"
    )


def _relative_name(folder: SharedPath) -> Column:
    """Return `path` relative to `folder`, or its base name if `folder` is a file or a glob."""
    if not folder.exists() or folder.is_file():
        return substring_index("path", "/", -1)
    absolute_path = regexp_replace("path", r"^[^:/]+:(//[^/]*)?", "")
    return substr(absolute_path, lit(len(folder.within_store()) + 2))


def _blocks_from_lines(lines: DataFrame) -> DataFrame:
    """Reassemble lines from the text source into blocks, restoring the BOM and newlines.

    The file size is compared with the total size of its lines, counting one LF each. Three extra
    bytes indicate a BOM, and one byte fewer indicates a missing trailing newline.
    """
    metadata = col("_metadata")
    indexed_lines = lines.select(
        url_decode(replace(metadata["file_path"], lit("+"), lit("%2B"))).alias("path"),
        metadata["file_modification_time"].alias("modified"),
        metadata["file_size"].alias("length"),
        metadata["file_block_start"].alias("split"),
        monotonically_increasing_id().alias("order"),
        decode(col("value").cast("binary"), _ONE_TO_ONE).alias("text"),
    ).withColumn("lot", floor(col("order") / _LINES_PER_BLOCK))
    block_keys = ["path", "split", "lot"]
    sorted_lines = sort_array(collect_list(struct("order", "text")))["text"]
    block_content = encode(
        concat(array_join(sorted_lines, "\n"), lit("\n")), _ONE_TO_ONE
    )
    blocks = indexed_lines.groupBy(*block_keys, "modified", "length").agg(
        block_content.alias("content")
    )

    file_window = Window.partitionBy("path")
    size = col("size")
    block_sizes = blocks.select(
        *block_keys, "modified", "length", length("content").alias("size")
    ).select(
        *block_keys,
        "modified",
        "length",
        (F.sum(size).over(file_window.orderBy("split", "lot")) - size).alias("before"),
        F.sum(size).over(file_window).alias("counted"),
    )
    content = col("content")
    bytes_before = col("before")
    size_diff = col("length") - col("counted")
    bom = when(size_diff > 0, lit(_BYTE_ORDER_MARK)).otherwise(lit(b""))
    has_extra_newline = (bytes_before + length(content) == col("counted")) & (
        size_diff != length(bom)
    )
    content = substring(content, 1, length(content) - has_extra_newline.cast("int"))
    return blocks.join(block_sizes, [*block_keys, "modified", "length"]).select(
        "path",
        "modified",
        when(bytes_before == 0, concat(bom, content))
        .otherwise(content)
        .alias("content"),
        when(bytes_before == 0, bytes_before)
        .otherwise(bytes_before + length(bom))
        .alias("offset"),
    )


def _find_empty_files(files: DataFrame) -> DataFrame:
    """Return the files that appear in Spark's file listing but produce no rows."""
    file_rows = [
        (unquote(uri).replace(":///", ":/", 1), 0, b"") for uri in files.inputFiles()
    ]
    schema = "path string, offset bigint, content binary"
    return files.sparkSession.createDataFrame(file_rows, schema).join(
        files, "path", "left_anti"
    )
