"""Near-duplicate detection using min-max hashing (Ji et al., "Min-Max Hash for Jaccard Similarity", 2013).

Documents whose signatures match on a band share an LSH bucket, and every edge is verified against the full shingle
sets. Buckets are never expanded into all candidate pairs:

1. Documents with identical shingle sets are connected directly and deduplicated to one representative.
2. Each document is compared with the leader (smallest id) of each of its buckets. This connects a near-duplicate
   cluster of any size with a few comparisons per document.
3. Buckets that still span multiple connected components are resolved exactly by :mod:`.open_buckets`.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercast.errors import SettingsError
from ordercast.llm.batches import with_kernel_columns, utf8_bytes
from ordercast.llm.components import connected_components
from ordercast.llm.hashing import GOLDEN_GAMMA, to_list_array, mix64, run_offsets
from ordercast.llm.open_buckets import find_remaining_edges
from ordercast.llm.tables import materialize_ids, look_up, stored, with_group_totals
from ordercast.llm.words import NOT_SPACE, TokenizedTexts
from ordercast.schema import column_named


@dataclass(frozen=True)
class MinHashSettings:
    """Documents are near duplicates if the Jaccard similarity of their word shingles is at least ``threshold``.

    With the default banding, the LSH false negative rate is about 1 in 50,000 for a pair at the threshold and
    1 in 8 million for a pair at 0.8. Each permutation is used by two bands, so ``bands`` must be even.
    """

    shingle_words: int = 5
    threshold: Fraction = Fraction(3, 4)
    bands: int = 40
    band_rows: int = 5
    seed: int = 0

    def __post_init__(self):
        if (
            min(self.shingle_words, self.bands, self.band_rows) < 1
            or self.bands % 2
            or not 0 < self.threshold <= 1
        ):
            raise SettingsError(
                "sizes must be positive, bands even, and the threshold above 0 and at most 1"
            )


def build_shingle_sets(
    texts: Sequence[bytes], shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the size of each text's set of hashed shingles and the concatenated sets, each sorted ascending."""
    words = TokenizedTexts(texts, NOT_SPACE)
    shingles = words.shingles(shingle_words)
    distinct_mask = np.zeros(len(words.hashes), dtype=bool)
    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    for start, end in zip(
        words.offsets.tolist(), (words.offsets[:-1] + shingle_counts).tolist()
    ):
        if start < end:
            shingles[start:end].sort()
            distinct_mask[start] = True
            distinct_mask[start + 1 : end] = (
                shingles[start + 1 : end] != shingles[start : end - 1]
            )
    distinct_indices = np.flatnonzero(distinct_mask)
    return (
        np.diff(np.searchsorted(distinct_indices, words.offsets)),
        shingles[distinct_indices],
    )


def compute_signatures(
    sizes: np.ndarray, shingles: np.ndarray, num_permutations: int, seed: int
) -> np.ndarray:
    """Return a signature matrix with one column per non-empty set: the per-permutation minima, then the maxima."""
    multipliers, addends = np.random.default_rng(seed).integers(
        2**32, size=(2, num_permutations), dtype=np.uint32
    )
    hashes = (mix64(shingles) >> 32).astype(np.uint32)
    starts = run_offsets(sizes)[:-1][sizes > 0]
    signatures = np.empty((2, num_permutations, len(starts)), dtype=np.uint32)
    for i in range(num_permutations):
        permuted = hashes * (multipliers[i] | 1)
        permuted += addends[i]
        signatures[0, i] = np.minimum.reduceat(permuted, starts)
        signatures[1, i] = np.maximum.reduceat(permuted, starts)
    return signatures.reshape(2 * num_permutations, len(starts))


def find_near_duplicates(
    docs_df: DataFrame,
    settings: MinHashSettings = MinHashSettings(),
    text_col: str = "text",
    id_col: str = "doc_id",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component) and ``kept`` per row.

    Words are split on ASCII whitespace and are case-insensitive for A to Z. Shingles are compared by 64-bit
    hash. Texts are not truncated, and a text with too few words forms a single shingle. Null or blank texts have
    no shingles and never match. Rows with a null id never match either; they are kept with a null component. Rows
    that share an id are treated as one document with the edges of all its texts. Other columns are ignored.
    """
    texts_df = docs_df.select(
        column_named(id_col).cast("long").alias("id"),
        utf8_bytes(text_col).alias("text"),
    )
    signatures_df = with_kernel_columns(
        texts_df,
        F.col("text"),
        partial(_compute_lsh_buckets, settings=settings),
        "n_shingles long, content binary, buckets array<long>",
    )
    signatures_df = stored(signatures_df.drop("text"), "signatures")
    eligible_df = signatures_df.filter(
        F.col("id").isNotNull() & (F.col("n_shingles") > 0)
    )

    members_df = _find_shared_buckets(eligible_df)
    shingles_df = _materialize_shingle_sets(
        texts_df.join(materialize_ids(members_df.select("id")), "id", "left_semi"),
        settings.shingle_words,
    )
    components_df = connected_components(
        _find_exact_duplicate_edges(eligible_df).union(
            _find_leader_edges(members_df, shingles_df, settings.threshold)
        )
    )

    non_leaders_df = members_df.filter(
        (F.col("id") != F.col("leader")) & (F.col("members") > 2)
    ).select("bucket", "id")
    remaining_edges_df = find_remaining_edges(
        _with_component_ids(non_leaders_df, components_df),
        shingles_df,
        settings.threshold,
    )
    assignments_df = _with_component_ids(
        signatures_df.select("id", "n_shingles"), components_df
    )
    if not remaining_edges_df.isEmpty():
        merges_df = connected_components(remaining_edges_df).toDF(
            "component_id", "merged_into"
        )
        joined_df = look_up(
            assignments_df, merges_df, "component_id", spread_by="id", how="left"
        )
        assignments_df = joined_df.select(
            "id",
            "n_shingles",
            F.coalesce("merged_into", "component_id").alias("component_id"),
        )
    return assignments_df.withColumn(
        "kept", F.col("id").eqNullSafe(F.col("component_id"))
    ).withColumnRenamed("id", "doc_id")


def drop_near_duplicates(
    docs_df: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id``, unchanged, from each cluster found by :func:`find_near_duplicates`.

    Rows with the same id and text are deduplicated. All rows with a null id are kept.
    """
    id_counts_df = (
        find_near_duplicates(docs_df, settings).groupBy("doc_id", "kept").count()
    )
    duplicate_ids_df = stored(
        id_counts_df.filter(~F.col("kept") | (F.col("count") > 1)), "duplicate-ids"
    )
    deduplicated_df = docs_df.join(
        materialize_ids(duplicate_ids_df.select("doc_id")), "doc_id", "left_anti"
    )
    if not (
        repeated_ids_df := duplicate_ids_df.filter("kept").select("doc_id")
    ).isEmpty():
        deduplicated_df = deduplicated_df.union(
            docs_df.join(
                materialize_ids(repeated_ids_df), "doc_id", "left_semi"
            ).dropDuplicates(["doc_id", "text"])
        )
    return deduplicated_df.select(*map(column_named, docs_df.columns))


def _compute_lsh_buckets(texts: list[bytes], settings: MinHashSettings) -> tuple:
    sizes, shingles = build_shingle_sets(texts, settings.shingle_words)
    signatures = compute_signatures(
        sizes, shingles, settings.bands * settings.band_rows // 2, settings.seed
    )
    buckets = np.arange(settings.bands, dtype=np.uint64)[:, None]
    for row in range(settings.band_rows):
        buckets = mix64(buckets * GOLDEN_GAMMA + signatures[row :: settings.band_rows])
    digests = [
        xxhash.xxh3_128_digest(shingle_set)
        for shingle_set in np.split(shingles, np.cumsum(sizes[:-1]))
    ]
    return (
        sizes,
        digests,
        to_list_array((sizes > 0) * settings.bands, buckets.T.ravel().view(np.int64)),
    )


def _materialize_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    def build_shingle_arrays(batch: list[bytes]) -> list:
        sizes, shingles = build_shingle_sets(batch, shingle_words)
        return [to_list_array(sizes, shingles.view(np.int64))]

    shingles_df = with_kernel_columns(
        texts, F.col("text"), build_shingle_arrays, "shingles array<long>"
    ).drop("text")
    return stored(shingles_df.distinct(), "shingle-sets")


def _with_group_leaders(df: DataFrame, key: str) -> DataFrame:
    """Return rows with a non-unique ``key``, adding the group size as ``members`` and its smallest id as ``leader``."""
    is_shared = F.col("members") > 1
    return with_group_totals(
        df,
        key,
        spread_by="id",
        having=is_shared,
        members=(F.sum, F.lit(1)),
        leader=(F.min, "id"),
    )


def _find_exact_duplicate_edges(signatures_df: DataFrame) -> DataFrame:
    return _with_group_leaders(signatures_df.select("id", "content"), "content").select(
        "id", F.col("leader").alias("other")
    )


def _find_shared_buckets(signatures_df: DataFrame) -> DataFrame:
    distinct_df = signatures_df.groupBy("content").agg(
        F.min("id").alias("id"), F.first("buckets").alias("buckets")
    )
    return stored(
        _with_group_leaders(
            distinct_df.select("id", F.explode("buckets").alias("bucket")), "bucket"
        ),
        "buckets",
    )


def _find_leader_edges(
    members_df: DataFrame, shingles_df: DataFrame, threshold: Fraction
) -> DataFrame:
    pairs_df = (
        members_df.filter(F.col("id") != F.col("leader"))
        .select("id", F.col("leader").alias("other"))
        .distinct()
    )
    joined_df = look_up(
        pairs_df, shingles_df.toDF("other", "other_shingles"), "other", spread_by="id"
    ).join(shingles_df, "id")
    overlap = F.size(F.array_intersect("shingles", "other_shingles")).cast("long")
    total_size = F.size("shingles").cast("long") + F.size("other_shingles")
    is_similar = (
        overlap * (threshold.denominator + threshold.numerator)
        >= total_size * threshold.numerator
    )
    return joined_df.filter(is_similar).select("id", "other")


def _with_component_ids(df: DataFrame, components_df: DataFrame) -> DataFrame:
    return df.join(components_df, "id", "left").withColumn(
        "component_id", F.coalesce("component_id", "id")
    )
