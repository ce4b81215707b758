"""Predefined corpus queries. Each takes a SparkSession and a directory of Parquet tables."""

import hashlib
import logging
import os
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercast.llm import (
    bpe,
    decontamination,
    embedding_dedup,
    language_id,
    minhash,
    pii,
    pseudo_likelihood,
    quality,
    toxicity,
    warc,
)
from ordercast.queries.catalog import table
from ordercast.session import scratch_path

log = logging.getLogger(__name__)

# Spark config that holds the pseudonymization key. Spark redacts configs with "secret" in their name from its logs.
PSEUDONYM_SECRET = "spark.ordercast.pseudonym.secret"
_DEMO_KEY = "ordercast trial key"

_VOCABULARY_FILE = "byte_bpe_50k.json"
_TOXICITY_THRESHOLD = 0.3

# Pages have no capture timestamp; a fixed value keeps record ids stable across runs.
_UNKNOWN_CAPTURE_TIME = datetime(1970, 1, 1, tzinfo=UTC)


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the configured pseudonymization key, or warn and fall back to a public key suitable only for demos."""
    if not (key := spark.conf.get(PSEUDONYM_SECRET, None)):
        log.warning(
            "%s is not set; anyone can reverse pseudonyms made with the trial key",
            PSEUDONYM_SECRET,
        )
    return (key or _DEMO_KEY).encode()


def load_default_tokenizer(tokenizer_dir: str | None = None) -> bpe.Tokenizer:
    """Load the byte-level BPE tokenizer from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return bpe.Tokenizer.from_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], _VOCABULARY_FILE)
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with its PII replaced by pseudonyms, along with the replacement spans."""
    pseudonymized = pii.pseudonymize(
        table(spark, data_dir, "documents"), get_pseudonym_key(spark)
    )
    return pseudonymized.select(
        "doc_id", "text", F.size("pii_spans").alias("n_replaced"), "pii_spans"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, read the bundles back and return each record's metadata."""
    archive_dir = scratch_path(spark, "web-archive")
    warc.write_archive(
        table(spark, data_dir, "pages"), archive_dir, _UNKNOWN_CAPTURE_TIME
    )
    records = warc.read_archive(spark, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each text, returning the token count and digests of the token ids and decoded text."""
    round_tripped = bpe.round_trip(
        table(spark, data_dir, "documents"), load_default_tokenizer()
    )
    return round_tripped.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _ids_sha256(F.col("token_ids")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the labels from training."""
    docs = table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, of=4)
    model = toxicity.train_toxicity(
        docs, table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= _TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def pseudo_likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's pseudo-likelihood under a masked language model trained on the full corpus."""
    docs = table(spark, data_dir, "documents")
    scored = pseudo_likelihood.score_pseudo_likelihood(
        docs, pseudo_likelihood.train_masked_model(docs)
    )
    return scored.select("doc_id", "n_words", "log_likelihood", "perplexity")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's weakly supervised prose probability and whether it meets the quality threshold."""
    docs = table(spark, data_dir, "documents")
    scored = quality.score_quality(docs, quality.train_quality(docs))
    score = F.col("quality")
    return scored.select(
        "doc_id",
        score.alias("score"),
        (score >= quality.QUALITY_THRESHOLD).alias("kept"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether deduplication keeps it."""
    return minhash.find_near_duplicates(table(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's neighbour count, near-duplicate cluster and whether deduplication keeps it."""
    return embedding_dedup.find_near_duplicate_vectors(
        table(spark, data_dir, "embeddings")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language, holding out a third of the documents from training."""
    docs = table(spark, data_dir, "documents")
    is_held_out = _in_fold(1, of=3)
    predictions = language_id.identify_language(
        docs, language_id.train_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and summarize the matching benchmark items."""
    contamination = decontamination.find_contamination(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether a document is in ``fold`` when split into ``of`` folds by the CRC32 of its id."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _ids_sha256(ids: Column) -> Column:
    """Return the SHA-256 digest of an id array serialized as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("string")
    def ids_sha256(id_lists: pa.Array) -> pa.Array:
        packed = (row.values.to_numpy().astype("<u4") for row in id_lists)
        return pa.array(
            [hashlib.sha256(row).hexdigest() for row in packed], pa.string()
        )

    return ids_sha256(ids)
