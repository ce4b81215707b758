"""Document scoring by masked pseudo-likelihood (Salazar et al., "Masked Language Model Scoring", 2020).

A window network is trained to predict masked words from their left and right context. A document's score is the
sum of the log-probabilities of its words, masking one word at a time.

Word counting and training both use the full corpus. Training runs over shards of increasing size: each task trains
a model replica on its own partition, and the replicas are averaged after every shard.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise, product

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercast.llm.batches import (
    with_kernel_columns,
    count_hashes,
    map_batches,
    chunk_texts,
    share,
    utf8_bytes,
)
from ordercast.llm.hashing import SortedHashes, run_sums
from ordercast.llm.tables import stored
from ordercast.llm.window_network import WindowNetwork
from ordercast.llm.words import ALPHANUMERIC, TokenizedTexts

# Replicas diverge fastest early in training, so the first shards are small. Bounds are in sixteenths of the corpus.
_SLICE_BOUNDS = (0, 1, 4, 16)

_SCORING_BATCH_SIZE = 8192
_ADAGRAD_INITIAL_ACCUMULATOR = 0.1


@dataclass(frozen=True)
class MaskedModelSettings:
    """Training hyperparameters. Each epoch masks a ``mask_rate`` fraction of each document's words and runs Adagrad.

    The most frequent words get dedicated symbols. The rest are hashed into the last quarter of the symbols and split
    each symbol's probability in proportion to their counts. Words outside the top ``lexicon_size`` use their mean count.
    """

    network: WindowNetwork = WindowNetwork()
    lexicon_size: int = 1 << 18
    mask_rate: float = 0.15
    epochs: int = 1
    batch_size: int = 1024
    learning_rate: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class Lexicon:
    """Maps each word to its symbol and to the word's log-probability given that symbol."""

    words: SortedHashes
    symbols: np.ndarray
    log_shares: np.ndarray
    rare_log_shares: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def from_counts(
        cls, word_counts: DataFrame, size: int, symbol_count: int
    ) -> "Lexicon":
        """Build a lexicon from per-word ``hash`` and ``occurrences``, smoothing each symbol for one unseen word."""
        num_buckets = symbol_count // 4
        num_dedicated = symbol_count - num_buckets
        top_words = (
            word_counts.orderBy(F.desc("occurrences"), "hash").limit(size).toArrow()
        )
        hashes = top_words["hash"].to_numpy()
        occurrences = top_words["occurrences"].to_numpy()
        bucket_counts = word_counts.groupBy(F.pmod("hash", F.lit(num_buckets))).agg(
            F.sum("occurrences"), F.count("*")
        )
        rare_tokens = 1.0 - np.bincount(hashes % num_buckets, occurrences, num_buckets)
        rare_words = 1.0 - np.bincount(hashes % num_buckets, minlength=num_buckets)
        for bucket, num_tokens, num_words in bucket_counts.collect():
            rare_tokens[bucket] += num_tokens
            rare_words[bucket] += num_words

        ranks = np.arange(len(hashes))
        symbols = np.where(
            ranks < num_dedicated, ranks, num_dedicated + hashes % num_buckets
        )
        frequencies = np.bincount(symbols, occurrences, symbol_count) + np.pad(
            rare_tokens, (num_dedicated, 0)
        )
        order = np.argsort(hashes.view(np.uint64))
        return cls(
            words=SortedHashes(hashes.view(np.uint64)[order]),
            symbols=symbols[order],
            log_shares=np.log(occurrences / frequencies[symbols])[order],
            rare_log_shares=np.log(
                rare_tokens / rare_words / frequencies[num_dedicated:]
            ),
            frequencies=np.maximum(frequencies, 0.01),
        )

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol and log P(word | symbol) for each word hash."""
        buckets = hashes.view(np.int64) % len(self.rare_log_shares)
        symbols = buckets + (len(self.frequencies) - len(self.rare_log_shares))
        log_probs = self.rare_log_shares[buckets]
        found, positions = self.words.find(hashes)
        symbols[found], log_probs[found] = (
            self.symbols[positions],
            self.log_shares[positions],
        )
        return symbols, log_probs


@dataclass(frozen=True)
class MaskedModel:
    """A trained masked language model and its lexicon."""

    lexicon: Lexicon
    network: WindowNetwork
    parameters: np.ndarray

    def score(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's word count and the sum of its words' conditional log-probabilities."""
        words = TokenizedTexts(texts, ALPHANUMERIC)
        symbols, log_probs = self.lexicon.look_up(words.hashes)
        contexts = self.network.contexts(symbols, words.owners())
        for offset in range(0, len(symbols), _SCORING_BATCH_SIZE):
            minibatch = slice(offset, offset + _SCORING_BATCH_SIZE)
            log_probs[minibatch] += self.network.log_probabilities(
                self.parameters, contexts[minibatch], symbols[minibatch]
            )
        return words.counts, run_sums(log_probs, words.offsets)


def train_masked_model(
    docs: DataFrame,
    settings: MaskedModelSettings = MaskedModelSettings(),
    text_col: str = "text",
) -> MaskedModel:
    """Train a masked language model on all rows, including duplicates. Reproducible for a given input partitioning.

    Words are runs of digits, letters and non-ASCII characters, with ASCII letters lowercased. Texts without words
    are ignored, and empty input yields a model with a roughly uniform word distribution.
    """
    texts = docs.select(utf8_bytes(text_col).alias("text"))
    network = settings.network
    word_counts = stored(
        count_hashes(
            texts,
            F.col("text"),
            lambda batch: TokenizedTexts(batch, ALPHANUMERIC).hashes,
        ),
        "word-counts",
    )
    lexicon = Lexicon.from_counts(word_counts, settings.lexicon_size, network.symbols)
    parameters = network.initial_parameters(lexicon.frequencies, settings.seed)
    state = np.stack(
        [parameters, np.full_like(parameters, _ADAGRAD_INITIAL_ACCUMULATOR)]
    )

    bucket = F.pmod(F.xxhash64("text"), F.lit(_SLICE_BOUNDS[-1]))
    for epoch, (low, high) in product(range(settings.epochs), pairwise(_SLICE_BOUNDS)):
        broadcast_state = share(docs.sparkSession, (lexicon, state))
        train_fn = partial(
            _train_partition, start=broadcast_state, settings=settings, epoch=epoch
        )
        replicas = map_batches(
            texts.filter(bucket.between(low, high - 1)),
            train_fn,
            "examples long, state binary",
        )
        num_examples, weighted_sum = replicas.rdd.treeAggregate(
            (0, 0.0), _accumulate_replica, _merge_totals, depth=3
        )
        broadcast_state.destroy()
        if num_examples:
            state = (
                (weighted_sum / num_examples).astype(np.float32).reshape(state.shape)
            )
    return MaskedModel(lexicon, network, state[0])


def score_pseudo_likelihood(
    docs: DataFrame, model: MaskedModel, text_col: str = "text"
) -> DataFrame:
    """Add or replace ``n_words``, ``log_likelihood`` and ``perplexity``. Lower perplexity means more typical text.

    Each row is scored independently and without truncation, regardless of ids or duplicates. Null texts and texts
    without words get a log-likelihood of 0 and a null perplexity.
    """
    scored = with_kernel_columns(
        docs, utf8_bytes(text_col), model.score, "n_words long, log_likelihood double"
    )
    return scored.withColumn(
        "perplexity", F.exp(-F.try_divide("log_likelihood", "n_words"))
    )


def _train_partition(
    batches, start: Broadcast, settings: MaskedModelSettings, epoch: int
) -> Iterator[tuple]:
    """Train on one partition, updating a local copy of the parameters and Adagrad accumulators."""
    lexicon = start.value[0]
    state = start.value[1].copy()
    num_examples = 0
    parameters, squared_grad_sums = state
    for batch in filter(len, batches):
        contexts, targets = _sample_masked_words(
            batch.column(0).to_pylist(), lexicon, settings, epoch
        )
        for offset in range(0, len(targets), settings.batch_size):
            minibatch = slice(offset, offset + settings.batch_size)
            gradient = settings.network.gradient(
                parameters, contexts[minibatch], targets[minibatch]
            )
            squared_grad_sums += gradient * gradient
            parameters -= settings.learning_rate * gradient / np.sqrt(squared_grad_sums)
        num_examples += len(targets)
    if num_examples:
        yield [num_examples], [state.tobytes()]


def _sample_masked_words(
    texts: list[bytes], lexicon: Lexicon, settings: MaskedModelSettings, epoch: int
) -> tuple[np.ndarray, np.ndarray]:
    """Mask words at random and return their contexts and target symbols in shuffled order."""
    rng = np.random.default_rng([settings.seed, epoch, len(texts)])
    contexts = []
    targets = []
    for chunk in chunk_texts(texts):
        words = TokenizedTexts(chunk, ALPHANUMERIC)
        symbols, _ = lexicon.look_up(words.hashes)
        masked_indices = np.flatnonzero(rng.random(len(symbols)) < settings.mask_rate)
        contexts.append(
            settings.network.contexts(symbols, words.owners())[masked_indices]
        )
        targets.append(symbols[masked_indices])
    order = rng.permutation(sum(map(len, targets)))
    return np.concatenate(contexts)[order], np.concatenate(targets)[order]


def _accumulate_replica(totals: tuple, copy) -> tuple:
    state = np.frombuffer(copy["state"], dtype=np.float32).astype(np.float64)
    return _merge_totals(totals, (copy["examples"], copy["examples"] * state))


def _merge_totals(left: tuple, right: tuple) -> tuple:
    return left[0] + right[0], left[1] + right[1]
