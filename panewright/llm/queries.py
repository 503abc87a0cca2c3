"""Queries that run each corpus operator on a full input table with production parameters."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, sha2, size

from panewright.llm import (
    block_search,
    bpe,
    line_dedup,
    mixing,
    multi_index,
    near_dedup,
    personal_data,
    quality,
    secret_scan,
    spans,
    url_filter,
)
from panewright.llm.minhash import MinHash
from panewright.llm.url_filter import ALLOW, BLOCK, SiteRule

TOKENIZER_FILE = "word_bpe_49k.json"
QUALITY_THRESHOLD = 0.3
FOLDS = 5

SITE_RULES = (
    SiteRule(BLOCK, "net", "/"),
    SiteRule(ALLOW, "example.net", "/en/"),
    SiteRule(BLOCK, "example.com", "/de/"),
    SiteRule(ALLOW, "org", "/fr/"),
)

# Hostname keywords that indicate gambling, pharmacy spam, adult content or advertising.
UNWANTED_HOST_WORDS = (
    "casino",
    "poker",
    "bets",
    "pills",
    "viagra",
    "porn",
    "xxx",
    "ads",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def fuzzy_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that have an exact or near duplicate in an earlier document."""
    return line_dedup.dedup_lines(_texts(spark, data_dir))


def multi_index_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 20 approximate nearest neighbours for each embedding whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    index = multi_index.build_index(vectors, k=20)
    return multi_index.find_nearest_neighbours(
        index, vectors.where(col("vec_id") % 20 == 0), k=20
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded text."""
    return tokenize_documents(_texts(spark, data_dir), tokenizer_dir).drop("packed_ids")


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using word bigrams and a similarity threshold of 0.8."""
    return near_dedup.find_near_duplicates(
        _texts(spark, data_dir), MinHash(shingle_words=2)
    )


def block_max_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 10 by integer score for each embedding whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return block_search.exact_top_k(
        vectors, vectors.where(col("vec_id") % 100 == 0), k=10
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's personal data spans, with counts and a checksum of rule matches."""
    annotated = personal_data.find_personal_data(_texts(spark, data_dir))
    return summarize_spans(annotated, personal_data.RULE_KINDS)


def neighbour_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the `held_out` fold."""
    docs = _texts(spark, data_dir)
    scored = quality.score_quality(docs, train_quality_model(spark, docs, data_dir))
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def fair_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in a mix weighted by the square root of source size."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source")
    return mixing.schedule_sources(docs, mixing.compute_temperature_weights(docs))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page using `SITE_RULES`, falling back to rules mined from the crawl."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    mined_rules = url_filter.mine_rules(
        url_filter.generate_weak_labels(pages, SITE_RULES, UNWANTED_HOST_WORDS)
    )
    return url_filter.classify_urls(pages, SITE_RULES, mined_rules).drop("url")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a checksum of rule matches."""
    docs = _texts(spark, data_dir)
    model = secret_scan.fit_randomness_model(secret_scan.extract_labelled_tokens(docs))
    return summarize_spans(
        secret_scan.find_secrets(docs, model), secret_scan.RULE_KINDS
    )


def summarize_spans(found: DataFrame, rule_kinds: Sequence[str]) -> DataFrame:
    """Return all `spans` per document, with per-kind counts and a checksum for `rule_kinds`."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in rule_kinds
        ),
        sha2(spans.format_spans(filter_by_kind(*rule_kinds)), 256).alias("base_sha256"),
        spans.format_spans(col("spans")).alias("spans"),
    )


def train_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> quality.QualityModel:
    """Train the classifier on `docs` and the labels in `data_dir`, excluding the held-out fold."""
    return quality.fit_quality_model(
        docs, read_table(spark, data_dir, "labels").where(~_is_held_out())
    )


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return token ids and checksums per document. `tokenizer_dir` defaults to `$TOKENIZER_DIR`."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return bpe.encode_and_decode(docs, tokenizer_path).select(
        "doc_id",
        "n_tokens",
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "packed_ids",
    )


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % FOLDS == 0
