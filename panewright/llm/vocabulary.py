"""Batch encoding and decoding with a byte-level BPE vocabulary from a `tokenizer.json` file.

BPE merges and decoding are implemented here. Normalization and pre-tokenization depend on Unicode
tables that differ between versions, so for non-Latin text those two steps are delegated to the
`tokenizers` library, using the file's configuration.
"""

import json
from collections.abc import Iterator
from itertools import chain
from pathlib import Path
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from panewright.llm.batches import (
    TokenizedTexts,
    flatten_text_bytes,
    lengths_to_offsets,
    concat_ranges,
    split_words,
)
from panewright.llm.merges import MergeTable

# Byte-level vocabularies map printable Latin-1 bytes to themselves, and the rest to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_CODE_POINT_TO_BYTE = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
    enumerate(_NON_PRINTABLE_BYTES, start=0x100)
)

# Configuration of tokenizers that split text into lowercase words and drop all whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_LATIN_PATTERN = r"^[\x{21}-\x{7E}\x{A1}-\x{17F}]*$"

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


class Vocabulary(NamedTuple):
    """Tokenizer state needed by each task. Its size depends on the file, not the corpus."""

    merges: MergeTable
    byte_ids: np.ndarray
    last_byte_ids: np.ndarray
    special_ids: dict[str, int]
    spellings: pa.Array
    separator: bytes
    splits_words: bool
    text_rules: str

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a local tokenizer file, rejecting unsupported options that would change the ids."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        added_tokens = config["added_tokens"]
        decoder = config["decoder"]
        pre_tokenizers = _get_pipeline_steps(config["pre_tokenizer"], "pretokenizers")
        normalizers = _get_pipeline_steps(config["normalizer"], "normalizers")
        if (
            model["type"] != "BPE"
            or [step["type"] for step in pre_tokenizers[-1:]] != ["ByteLevel"]
            or (decoder and decoder["type"] != "ByteLevel")
            or any(model.get(option) for option in _UNSUPPORTED_MODEL_OPTIONS)
            or any(
                token[option]
                for token in added_tokens
                for option in _UNSUPPORTED_ADDED_TOKEN_OPTIONS
            )
            or any(token["normalized"] and normalizers for token in added_tokens)
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")

        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        alphabet = [
            chr(code_point)
            for code_point in sorted(_CODE_POINT_TO_BYTE, key=_CODE_POINT_TO_BYTE.get)
        ]
        special_ids = {token["content"]: token["id"] for token in added_tokens}
        to_bytes = _token_to_bytes if decoder else str.encode
        id_to_bytes = {token_id: to_bytes(token) for token, token_id in vocab.items()}
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in special_ids.items()
        }
        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        return cls(
            merges=MergeTable.of(merges),
            byte_ids=np.array([vocab[char] for char in alphabet], np.int32),
            last_byte_ids=np.array(
                [vocab[char + suffix] for char in alphabet], np.int32
            ),
            special_ids=special_ids,
            spellings=pa.array(
                map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary()
            ),
            separator=b"" if decoder else b" ",
            splits_words=(normalizers, pre_tokenizers)
            == (_WORD_NORMALIZERS, _WORD_PRE_TOKENIZERS)
            and all(token.split() == [token] for token in special_ids),
            text_rules=json.dumps({**config, "model": empty_model, "added_tokens": []}),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode non-null texts as token ids. Each distinct word is split and merged only once."""
        if self.splits_words:
            chunks = split_words(texts)
        else:
            chunks = TokenizedTexts(
                texts, np.arange(len(texts)), np.arange(len(texts) + 1)
            )
        pre_tokens = pa.array(self._pieces(chunks.distinct), pa.list_(pa.binary()))
        dict_encoded = pre_tokens.flatten().dictionary_encode()
        tokens, offsets = self._merged(dict_encoded.dictionary)
        for codes, bounds in (
            (dict_encoded.indices.to_numpy(), pre_tokens.offsets.to_numpy()),
            (chunks.codes, chunks.offsets),
        ):
            counts = np.diff(offsets)[codes]
            tokens = tokens[concat_ranges(offsets[codes], counts)]
            offsets = lengths_to_offsets(counts)[bounds]
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), tokens)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text. Null and unknown ids are skipped."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        is_unknown = (flat_ids < 0) | (flat_ids >= len(self.spellings))
        tokens = self.spellings.take(pa.array(flat_ids, mask=is_unknown))
        valid_offsets = lengths_to_offsets(
            tokens.is_valid().to_numpy(zero_copy_only=False)
        )
        offsets = valid_offsets[
            lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        token_lists = pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), tokens.drop_null()
        )
        joined = pc.binary_join(token_lists, self.separator).to_pylist()
        return pa.array((text.decode(errors="replace") for text in joined), pa.string())

    def _pieces(self, chunks: pa.Array) -> Iterator[list[bytes | str]]:
        """Yield the pre-tokens of each text chunk. BPE merges never cross pre-token boundaries.

        Each special token is a separate pre-token, prefixed with a byte that is invalid in UTF-8.
        """
        tokenizer = Tokenizer.from_str(self.text_rules)
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        special_pattern = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        find_latin_words = regex.compile(_WORD_PATTERN).findall

        def pre_tokenize(text: str) -> list[bytes]:
            if text in self.special_ids:
                return [_encode_special_token(text)]
            text = (
                tokenizer.normalizer.normalize_str(text)
                if tokenizer.normalizer
                else text
            )
            return [
                _token_to_bytes(pre_token)
                for pre_token, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
            ]

        fast_path_mask = pc.and_(
            pc.match_substring_regex(chunks, _LATIN_PATTERN), self.splits_words
        )
        for token in self.special_ids:
            fast_path_mask = pc.and_not(
                fast_path_mask, pc.match_substring(chunks, token)
            )
        for chunk, use_fast_path in zip(
            *(a.to_numpy(zero_copy_only=False) for a in (chunks, fast_path_mask))
        ):
            if use_fast_path:
                lower = chunk.lower()
                yield [lower] if lower.isalpha() else find_latin_words(lower)
            else:
                yield list(
                    chain.from_iterable(
                        map(pre_tokenize, filter(None, special_pattern.split(chunk)))
                    )
                )

    def _merged(self, pre_tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges to distinct pre-tokens and return flattened token ids and offsets."""
        content, offsets = flatten_text_bytes(pre_tokens)
        symbols = self.byte_ids[content]
        lengths = np.diff(offsets)
        symbols[offsets[1:] - 1] = self.last_byte_ids[content[offsets[1:] - 1]]
        for token, token_id in self.special_ids.items():
            if (
                index := pc.index(pre_tokens, _encode_special_token(token)).as_py()
            ) >= 0:
                symbols[offsets[index]], lengths[index] = token_id, 1
        tokens, counts = self.merges.apply(
            symbols[concat_ranges(offsets[:-1], lengths)], lengths
        )
        return tokens, lengths_to_offsets(counts)


def _get_pipeline_steps(config: dict | None, steps_key: str) -> list[dict]:
    return config.get(steps_key, [config]) if config else []


def _token_to_bytes(spelling: str) -> bytes:
    return spelling.translate(_CODE_POINT_TO_BYTE).encode("latin-1")


def _encode_special_token(special_token: str) -> bytes:
    return b"\xff" + special_token.encode()
