"""Text quality scoring using k-nearest neighbours in a latent semantic space.

Each text is represented as a bag of terms: hashed words, character-class trigrams, and counts of
word repeats at short lags. The term matrix of a bounded sample of labelled texts is weighted by
inverse document frequency and factorised with a truncated SVD (Deerwester et al., "Indexing by
Latent Semantic Analysis", 1990). The sample's latent vectors are broadcast, and every document is
compared with all of them in batches. Scoring requires no shuffle.
"""

import pickle
import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col

from panewright.llm.batches import flatten_text_bytes, split_words, iter_text_chunks
from panewright.llm.frames import Workspace, bounded_sample

# Bytes in each character class. All other bytes are treated as symbols (class 0).
_CHAR_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    string.whitespace.encode(),
    b".,;:'\"()-",
    b"!?",
)
_BYTE_TO_CLASS = np.array(
    [
        sum(n * (byte in members) for n, members in enumerate(_CHAR_CLASSES, 1))
        for byte in range(256)
    ],
    np.int16,
)
_N_CHAR_CLASSES = len(_CHAR_CLASSES) + 1
_WORD_TERMS = 512
_SHAPE_TERMS = _N_CHAR_CLASSES**3
_ECHO_TERMS = 4
N_TERMS = _WORD_TERMS + _SHAPE_TERMS + _ECHO_TERMS

# Quantization makes dot products of unit vectors exact, so identical texts tie in any batch.
_QUANTIZATION_SCALE = 2.0**20
_PRODUCTS_PER_BATCH = 2**19


class QualityModel(NamedTuple):
    """A latent space projection, with the unit vectors and labels of the training examples."""

    centre: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def embed(self, terms: np.ndarray) -> np.ndarray:
        """Project rows of term weights to unit vectors. Texts without words get the zero vector."""
        latent = (terms - self.centre) @ self.projection * terms.any(1, keepdims=True)
        norms = np.linalg.norm(latent, axis=1, keepdims=True)
        return (
            np.round(
                latent / np.where(norms > 1e-9, norms, np.inf) * _QUANTIZATION_SCALE
            )
            / _QUANTIZATION_SCALE
        )

    def vote(
        self, vectors: np.ndarray, neighbours: int, sharpness: float
    ) -> np.ndarray:
        """Return the mean label of each vector's neighbours, weighted by cosine ** `sharpness`."""
        if not len(self.labels):
            return np.full(len(vectors), 0.5)
        scores = np.full(len(vectors), self.labels.mean())
        kth = max(len(self.labels) - neighbours, 0)
        step = max(_PRODUCTS_PER_BATCH // len(self.labels), 1)
        for start in range(0, len(vectors), step):
            cosines = vectors[start : start + step] @ self.vectors.T
            cutoff = np.maximum(
                np.partition(cosines, kth, axis=1)[:, [kth]], 1 / _QUANTIZATION_SCALE
            )
            rows, neighbour_idx = np.divmod(
                np.flatnonzero(cosines >= cutoff), len(self.labels)
            )
            weights = cosines[rows, neighbour_idx] ** sharpness
            weighted_sums = np.bincount(
                rows, weights * self.labels[neighbour_idx], len(cosines)
            )
            total_weights = np.bincount(rows, weights, len(cosines))
            np.divide(
                weighted_sums,
                total_weights,
                out=scores[start : start + step],
                where=total_weights > 0,
            )
        return scores


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 8192,
    dimensions: int = 32,
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Fit a model on up to `max_examples` documents labelled 0 or 1, sampled by id hash.

    The limit bounds both the matrix factorised in a single task (3.5 kB per example) and the size
    of the model, which is the only data collected and later broadcast. Null ids, other labels and
    texts without words are ignored. Duplicate ids are merged using their mean label and
    lexicographically smallest text.
    """

    @arrow_udf("binary")
    def pack_term_weights(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_chunks(batches):
            yield pa.array(map(bytes, compute_term_weights(texts)), pa.binary())

    def fit_and_serialize(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        model = _factorise(*_build_training_data(batches), dimensions)
        pa.default_memory_pool().release_unused()
        yield pa.record_batch({"model": [pickle.dumps(tuple(model))]})

    texts = docs.select(col(id_col).alias("id"), col(text_col).alias("text"))
    doc_labels = labels.select(
        col(id_col).alias("id"), col(label_col).cast("double").alias("label")
    )
    doc_labels = (
        doc_labels.where(col("label").isin(0, 1))
        .groupBy("id")
        .agg(avg("label").alias("label"))
    )
    with Workspace(docs.sparkSession) as workspace:
        matched_labels = workspace.save(
            doc_labels.join(texts.select("id"), "id", "semi")
        )
        sampled_docs = texts.join(
            broadcast(bounded_sample(matched_labels, "id", max_examples)), "id"
        )
        examples = sampled_docs.groupBy("id", "label").agg(F.min("text").alias("text"))
        features = examples.select(
            "id", "label", pack_term_weights("text").alias("terms")
        )
        sorted_features = features.repartition(1).sortWithinPartitions("id")
        model_rows = sorted_features.mapInArrow(
            fit_and_serialize, "model binary"
        ).collect()
    if not model_rows:
        return _factorise(*_build_training_data([]), dimensions)
    return QualityModel(*pickle.loads(model_rows[0].model))


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    *,
    neighbours: int = 25,
    sharpness: float = 4.0,
    text_col: str = "text",
    score_col: str = "score",
) -> DataFrame:
    """Add a quality score from 0 to 1 to each row of `docs`, based only on its full text.

    Examples tied with the furthest of the `neighbours` are included in the vote. Texts that are
    null, have no words or have no similar example get the mean training label, or 0.5 if the model
    has no examples. Duplicate rows are each scored.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = QualityModel(*broadcast_model.value)
        for texts in iter_text_chunks(batches):
            yield pa.array(
                local_model.vote(
                    local_model.embed(compute_term_weights(texts)),
                    neighbours,
                    sharpness,
                )
            )

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for a score filter.
    return docs.withColumn(score_col, score.asNondeterministic()(text_col))


def compute_term_weights(texts: pa.Array) -> np.ndarray:
    """Return one row per text with the square root of each term's frequency within its type."""
    words = split_words(texts)
    n_words = np.diff(words.offsets)
    text_idx = np.repeat(np.arange(len(texts)), n_words)
    buckets = text_idx * _WORD_TERMS + (words.hashes() % np.uint64(_WORD_TERMS)).astype(
        np.int64
    )
    word_counts = np.bincount(buckets, minlength=len(texts) * _WORD_TERMS).reshape(
        len(texts), -1
    )

    repeat_counts = np.zeros((len(texts), _ECHO_TERMS))
    for lag in range(1, _ECHO_TERMS + 1):
        is_repeat = (words.codes[lag:] == words.codes[:-lag]) & (
            text_idx[lag:] == text_idx[:-lag]
        )
        repeat_counts[:, lag - 1] = np.bincount(
            text_idx[lag:][is_repeat], minlength=len(texts)
        )

    content, offsets = flatten_text_bytes(texts)
    classes = _BYTE_TO_CLASS[content]
    trigrams = (
        classes[:-2] * _N_CHAR_CLASSES + classes[1:-1]
    ) * _N_CHAR_CLASSES + classes[2:]
    n_trigrams = np.maximum(np.diff(offsets) - 2, 0) * (n_words > 0)
    text_trigrams = (
        trigrams[start : start + count] for start, count in zip(offsets, n_trigrams)
    )
    trigram_counts = np.array(
        [np.bincount(codes, minlength=_SHAPE_TERMS) for codes in text_trigrams]
    )
    word_totals, trigram_totals = (
        np.maximum(n, 1)[:, None] for n in (n_words, n_trigrams)
    )
    frequencies = [
        word_counts / word_totals,
        trigram_counts / trigram_totals,
        repeat_counts / word_totals,
    ]
    return np.sqrt(np.hstack(frequencies), dtype=np.float32)


def _build_training_data(
    batches: Iterable[pa.RecordBatch],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the term matrix and labels, skipping examples with no terms."""
    matrix, labels = bytearray(), []
    for batch in batches:
        for packed, label in zip(batch["terms"], batch["label"].to_pylist()):
            if np.frombuffer(packed.as_buffer(), np.float32).any():
                matrix += packed.as_py()
                labels.append(label)
    return np.frombuffer(matrix, np.float32).reshape(-1, N_TERMS), np.array(labels)


def _factorise(terms: np.ndarray, labels: np.ndarray, dimensions: int) -> QualityModel:
    """Fit a truncated SVD of the centred, IDF-weighted term matrix using its Gram matrix."""
    idf = 1 + np.log((1 + len(terms)) / (1 + np.count_nonzero(terms, axis=0)))
    centre = terms.sum(0, np.float64) / max(len(terms), 1)
    blocks = np.array_split(terms, len(terms) // 1024 + 1)
    weighted = ((block - centre) * idf for block in blocks)
    eigenvalues, eigenvectors = np.linalg.eigh(
        sum(block.T @ block for block in weighted)
    )
    eigenvectors = (eigenvectors * (eigenvalues > 1e-9))[:, -dimensions:]
    model = QualityModel(centre, idf[:, None] * eigenvectors, np.empty(0), labels)
    return model._replace(vectors=np.vstack([model.embed(block) for block in blocks]))
