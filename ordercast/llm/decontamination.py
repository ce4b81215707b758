"""Benchmark contamination detection using a prefix-filtered set similarity join.

The first pass counts the benchmark's shingles across the corpus to rank them by frequency. The second pass joins
each document with the rarest shingles of every window and verifies the candidates.

The benchmark is indexed in shards of bounded size. A single shard is broadcast, so documents are not shuffled.
With multiple shards, the second pass extracts the words around each prefix token, Spark joins these excerpts to
the shards that index their tokens, and a third pass joins the hits back to the documents. Adding further shards
never adds passes over the corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercast.errors import SettingsError
from ordercast.llm.batches import (
    with_kernel_columns,
    count_hashes,
    filter_by_derived_columns,
    map_batches,
    chunk_texts,
    share,
    unique_column_name,
    utf8_bytes,
)
from ordercast.llm.shingle_screen import ShingleFilter
from ordercast.llm.tables import look_up, stored
from ordercast.llm.window_index import WindowIndex
from ordercast.llm.words import ALPHANUMERIC, TokenizedTexts
from ordercast.schema import column_named

_HITS_SCHEMA = "n_words long, hit_spans array<struct<start: long, end: long>>, item_ids array<string>"


@dataclass(frozen=True)
class ContaminationSettings:
    """Thresholds for matching benchmark passages and flagging a document as contaminated.

    A window is ``window_words`` consecutive words of an item, or the whole item if shorter. It matches a span of
    equal length that has at least the fraction ``containment`` of its shingles at the same positions. A value of 1
    requires a word-for-word match.
    """

    window_words: int = 13
    containment: float = 1.0
    min_hit_share: Fraction = Fraction(1, 20)
    shard_bytes: int = 4 << 20

    def __post_init__(self):
        if self.window_words < 1 or not 0 < self.containment <= 1:
            raise SettingsError(
                "window_words must be positive, and containment above 0 and at most 1"
            )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContaminationSettings = ContaminationSettings(),
    text_col: str = "text",
    id_col: str = "doc_id",
) -> DataFrame:
    """Add or replace the columns ``n_words``, ``hit_spans``, ``item_ids``, ``n_hit`` and ``contaminated``.

    ``benchmark`` must have ``item_id`` and ``text``. Words are runs of digits, letters and non-ASCII characters,
    compared by 64-bit hash ignoring ASCII case. ``hit_spans`` holds the zero-based word ranges covered by matching
    windows; ``item_ids`` holds the distinct item ids of those windows, as sorted strings.

    Every row is searched in full and independently, including duplicates and rows with a null id. A null or empty
    text has no words and is clean. An item without words matches nothing; an item with a null id produces hits but
    is omitted from ``item_ids``.
    """
    items = benchmark.select(
        F.col("item_id").cast("string"), utf8_bytes("text").alias("text")
    ).filter(F.length("text") > 0)
    total_bytes = (
        items.agg(
            F.sum(F.length("text") + F.coalesce(F.length("item_id"), F.lit(0)))
        ).first()[0]
        or 0
    )
    if total_bytes <= settings.shard_bytes:
        index = _build_shard_index(items, settings)
        _choose_prefixes(
            index,
            count_hashes(docs, utf8_bytes(text_col), index.known_shingles),
            settings,
        )
        with_hits = with_kernel_columns(
            docs, utf8_bytes(text_col), index.search, _HITS_SCHEMA
        )
    else:
        row_key = F.concat_ws(
            " ", F.sha2(utf8_bytes(text_col), 256), column_named(id_col).cast("string")
        )
        hits = _find_sharded_hits(
            docs.select(row_key.alias("row"), utf8_bytes(text_col).alias("text")),
            items,
            total_bytes,
            settings,
        )
        with_word_counts = with_kernel_columns(
            docs,
            utf8_bytes(text_col),
            lambda texts: [TokenizedTexts(texts, ALPHANUMERIC).counts],
            "n_words long",
        )
        with_hits = _with_hits(with_word_counts, row_key, hits)

    n_hit = F.aggregate(
        "hit_spans",
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    threshold = settings.min_hit_share
    meets_threshold = (
        F.col("n_hit") * threshold.denominator >= F.col("n_words") * threshold.numerator
    )
    item_ids = F.array_sort(F.array_distinct(F.array_compact("item_ids")))
    with_hit_counts = with_hits.withColumns({"item_ids": item_ids, "n_hit": n_hit})
    return with_hit_counts.withColumn(
        "contaminated", (F.col("n_hit") > 0) & meets_threshold
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContaminationSettings = ContaminationSettings(),
) -> DataFrame:
    """Return the rows of ``docs`` not flagged by :func:`find_contamination`, with their columns unchanged."""
    is_clean = ~F.col("contaminated")
    return filter_by_derived_columns(
        docs,
        ["doc_id", "text"],
        lambda df: find_contamination(df, benchmark, settings),
        is_clean,
    )


def _build_shard_index(
    items: DataFrame, settings: ContaminationSettings
) -> WindowIndex:
    """Build the index for one shard. Items are sorted so that a rebuild yields the same prefixes."""
    table = items.select("item_id", "text").distinct().toArrow().sort_by("text")
    return WindowIndex(
        table["item_id"].combine_chunks(),
        table["text"].to_pylist(),
        settings.window_words,
    )


def _choose_prefixes(
    index: WindowIndex, shard_counts: DataFrame, settings: ContaminationSettings
) -> None:
    counts = shard_counts.toArrow()
    index.index_prefixes(
        counts["hash"].to_numpy().view("u8"),
        counts["occurrences"].to_numpy(),
        settings.containment,
    )


def _find_sharded_hits(
    texts: DataFrame,
    items: DataFrame,
    total_bytes: int,
    settings: ContaminationSettings,
) -> DataFrame:
    """Return ``hit_spans`` and ``item_ids`` for each ``row`` of ``texts`` with a hit, loading one index at a time."""
    spark = texts.sparkSession
    shards = range(ceil(total_bytes / settings.shard_bytes))
    sharded = items.withColumn(
        "shard", F.pmod(F.xxhash64("item_id", "text"), F.lit(len(shards)))
    )
    items = stored(sharded.repartition("shard"), "benchmark", partition_by=["shard"])

    shingle_filter = ShingleFilter(total_bytes)
    for shard in shards:
        index = _build_shard_index(items.filter(F.col("shard") == shard), settings)
        shingle_filter.add(index.shingles.hashes, index.widths)
    counts = stored(
        count_hashes(texts, F.col("text"), shingle_filter.passing), "shingle-counts"
    )

    def build_prefix_index(shard: int) -> WindowIndex:
        index = _build_shard_index(items.filter(F.col("shard") == shard), settings)
        shard_hashes = F.broadcast(_hashes_to_df(spark, index.shingles.hashes))
        _choose_prefixes(
            index, counts.join(shard_hashes, "hash", "left_semi"), settings
        )
        return index

    prefix_filter = ShingleFilter(total_bytes)
    routes = []
    for shard, index in enumerate(map(build_prefix_index, shards)):
        prefix_filter.add(index.prefix_tokens(), index.widths)
        routes.append(
            stored(
                _hashes_to_df(spark, index.prefix_tokens()).withColumn(
                    "shard", F.lit(shard)
                ),
                "prefixes",
            )
        )
    excerpts = _route_to_shards(
        _extract_excerpts(texts, prefix_filter, settings.window_words),
        reduce(DataFrame.union, routes),
    )

    hits = reduce(
        DataFrame.union,
        (
            _verify_excerpts(
                excerpts.filter(F.col("shard") == n), build_prefix_index(n)
            )
            for n in shards
        ),
    )
    spans, item_ids = (
        F.flatten(F.collect_list(name)) for name in ("hit_spans", "item_ids")
    )
    return stored(
        hits.groupBy("row").agg(
            _merged(spans).alias("hit_spans"), item_ids.alias("item_ids")
        ),
        "hit-rows",
    )


def _hashes_to_df(spark: SparkSession, hashes: np.ndarray) -> DataFrame:
    return spark.createDataFrame(pa.table({"hash": hashes.view(np.int64)}))


def _extract_excerpts(
    texts: DataFrame, prefix_filter: ShingleFilter, window_words: int
) -> DataFrame:
    """Extract the excerpts around each ``row``'s candidate prefix ``tokens``."""
    broadcast_filter = share(texts.sparkSession, prefix_filter)

    def extract(batches) -> Iterator[tuple]:
        for batch in batches:
            offset = 0
            for chunk in chunk_texts(batch["text"].to_pylist()):
                text_indices, *excerpt_columns = broadcast_filter.value.excerpts(
                    chunk, window_words
                )
                yield batch["row"].take(text_indices + offset), *excerpt_columns
                offset += len(chunk)

    return stored(
        map_batches(
            texts,
            extract,
            "row string, first_word long, text binary, tokens array<long>",
        ),
        "excerpts",
    )


def _route_to_shards(excerpts: DataFrame, routes: DataFrame) -> DataFrame:
    """Replicate each excerpt once per ``shard`` that indexes any of its tokens."""
    excerpt_key = ["row", "first_word", "length"]
    excerpts = excerpts.withColumn("length", F.length("text")).dropDuplicates(
        [*excerpt_key, "tokens"]
    )
    probes = excerpts.select(
        *excerpt_key, F.explode(F.array_distinct("tokens")).alias("hash")
    )
    target_shards = (
        look_up(probes, routes, "hash", spread_by="row")
        .select(*excerpt_key, "shard")
        .distinct()
    )
    return stored(
        excerpts.drop("tokens").join(target_shards, excerpt_key),
        "routed-excerpts",
        partition_by=["shard"],
    )


def _verify_excerpts(excerpts: DataFrame, index: WindowIndex) -> DataFrame:
    """Verify one shard's excerpts and convert their spans to word offsets in the full text."""
    results = with_kernel_columns(excerpts, F.col("text"), index.search, _HITS_SCHEMA)
    offset = F.col("first_word")
    spans = F.transform(
        "hit_spans",
        lambda span: F.struct(
            *((span[field] + offset).alias(field) for field in ("start", "end"))
        ),
    )
    return stored(
        results.filter(F.size("hit_spans") > 0).select(
            "row", spans.alias("hit_spans"), "item_ids"
        ),
        "hits",
    )


def _with_hits(docs: DataFrame, row_key: Column, hits: DataFrame) -> DataFrame:
    hits_col = unique_column_name(docs, "hits")
    joined = docs.join(
        hits.select(F.struct("*").alias(hits_col)),
        row_key == F.col(hits_col)["row"],
        "left",
    )
    array_columns = {
        name: F.coalesce(F.col(hits_col)[name], F.array())
        for name in ("hit_spans", "item_ids")
    }
    return joined.withColumns(array_columns).drop(hits_col)


def _merged(spans: Column) -> Column:
    """Sort spans and merge those that are adjacent or overlapping."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        extended_last = last.withField("end", F.greatest(last["end"], span["end"]))
        merged = F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended_last)
        return F.when(last["end"] >= span["start"], merged).otherwise(
            F.array_append(acc, span)
        )

    return F.aggregate(F.array_sort(spans), F.slice(spans, 1, 0), merge_span)
