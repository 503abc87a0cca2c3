"""BPE encoding and decoding compatible with the `tokenizers` library.

No special tokens are added and nothing is truncated or padded; special tokens that appear in the
text map to their ids. Rows are processed independently without a shuffle, so duplicate rows are
preserved. Texts of any length are encoded in full. Null text is treated as empty, and invalid
UTF-8 bytes are replaced with U+FFFD.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, floor, make_valid_utf8, octet_length

from panewright.llm.batches import iter_slices_by_cost, iter_text_chunks
from panewright.llm.frames import with_derived_columns
from panewright.llm.vocabulary import Vocabulary

_ID_BYTES = 4
_IDS_PER_BATCH = 2**20

# Larger batches have a higher share of repeated words, which skip the BPE merge step.
_BATCH_SIZE_MB = 2


def encode(
    docs: DataFrame, tokenizer_file: str, *, text_col: str = "text"
) -> DataFrame:
    """Encode `text_col` and add the result as a `token_ids` array column."""
    vocabulary = Vocabulary.load(tokenizer_file)

    @arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(vocabulary.encode, iter_text_chunks(batches, _BATCH_SIZE_MB))

    return docs.withColumn("token_ids", encode_udf(make_valid_utf8(text_col)))


def decode(
    df: DataFrame, tokenizer_file: str, *, ids_col: str = "token_ids"
) -> DataFrame:
    """Add a `decoded` text column. Null arrays count as empty; null and unknown ids are skipped.

    If the tokenizer file defines no decoder, the token strings are joined with spaces.
    """
    vocabulary = Vocabulary.load(tokenizer_file)

    @arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for chunk in iter_slices_by_cost(
                ids.value_lengths().fill_null(0).to_numpy(), _IDS_PER_BATCH
            ):
                yield vocabulary.decode(ids[chunk])

    return df.withColumn("decoded", decode_udf(ids_col))


def encode_and_decode(
    docs: DataFrame, tokenizer_file: str, *, text_col: str = "text"
) -> DataFrame:
    """Encode and decode in one pass, adding `n_tokens`, `packed_ids` and `decoded` to `docs`.

    Ids are packed as little-endian unsigned 32-bit integers, the format training loaders expect.
    """
    vocabulary = Vocabulary.load(tokenizer_file)

    @arrow_udf("packed_ids binary, decoded string")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in map(vocabulary.encode, iter_text_chunks(batches, _BATCH_SIZE_MB)):
            fields = [_pack_token_ids(ids), vocabulary.decode(ids)]
            yield pa.StructArray.from_arrays(fields, ["packed_ids", "decoded"])

    return with_derived_columns(
        docs,
        round_trip_udf(make_valid_utf8(text_col)),
        lambda result: {
            "n_tokens": floor(octet_length(result["packed_ids"]) / _ID_BYTES),
            "packed_ids": result["packed_ids"],
            "decoded": result["decoded"],
        },
    )


def _pack_token_ids(ids: pa.ListArray) -> pa.Array:
    offsets = ids.offsets.to_numpy() * _ID_BYTES
    values = ids.values.to_numpy().astype("<u4")
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(ids), buffers)
