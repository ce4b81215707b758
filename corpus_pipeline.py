"""Pipeline that converts raw documents into training tokens.

Quality filtering runs first so that deduplication cannot retain a low-quality copy. Decontamination runs before
pseudonymization modifies the text. Each stage is materialized, so losing an executor recomputes at most one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercast.llm import bpe, decontamination, minhash, pii, quality
from ordercast.llm.queries import load_default_tokenizer, get_pseudonym_key
from ordercast.llm.tables import stored
from ordercast.queries.catalog import table


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with null or blank text."""
    return quality.drop_low_quality(docs, quality.train_quality(docs))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, and deduplicate identical rows."""
    return minhash.drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap the benchmark. Rows with null text are kept."""
    return decontamination.drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pseudonymize PII in ``text`` and adjust ``n_chars`` for any change in length. Null texts stay null."""
    pseudonymized_df = pii.pseudonymize(
        docs.select("text", F.struct("*").alias("row")), get_pseudonym_key(spark)
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length_delta = F.coalesce(F.length("text") - F.length("row.text"), F.lit(0))
        row = row.withField("n_chars", F.col("row.n_chars") + length_delta)
    return pseudonymized_df.select(row.alias("row")).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and flag whether its ids decode back to the text. Null text is treated as empty."""
    tokenized_df = bpe.round_trip(
        docs.select("doc_id", "text"), load_default_tokenizer()
    )
    return tokenized_df.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"),
    )


STAGES = [
    ("quality", keep_prose),
    ("near_dedup", keep_one_copy),
    ("decontamination", keep_uncontaminated),
    ("pii", hide_personal_data),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. An empty table produces an empty result."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
