"""Distributed training of an interpolated n-gram model with modified Kneser-Ney smoothing (Chen and Goodman, 1998).

Each word is identified by its hash, with no vocabulary cutoff, and each n-gram is an array row of words. Counts are
sharded by context (the n-gram without its last word) and shuffled as packed, sorted arrays.

The model is a table with one weight per stored n-gram and context, such that a token's log probability is the sum
of its matching weights. The most frequently used weights are broadcast and the rest are looked up with a join.
Weights are fixed-point integers, so sums do not depend on which weights were broadcast and which were joined.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import starmap

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    inline,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    posexplode,
    rint,
    shiftright,
    size,
    when,
)

from wardcast.llm.arrays import (
    SortedHashes,
    list_array,
    mix64,
    odd_multipliers,
    concat_ranges,
    row_sums,
    run_offsets,
    count_values,
)
from wardcast.llm.documents import select_texts
from wardcast.llm.execution import (
    Workspace,
    batch_by_size,
    materialize_for_application,
    look_up,
    share,
    slices,
)
from wardcast.llm.packing import pack, pack_sorted, unpack, unpack_sorted
from wardcast.llm.vocabulary import END
from wardcast.llm.words import TokenizedTexts
from wardcast.operators.skew import get_shuffle_parallelism

# Output schema of ``CommonWeights.weigh_texts``.
TEXT_WEIGHTS_SCHEMA = "n_tokens long, common_weight long, rare_keys array<long>"
# Fixed-point scale: weight = log10(factor) * WEIGHT_SCALE.
WEIGHT_SCALE = 2**28

_PACKED_NGRAMS_TYPE = "struct<pivots: binary, others: binary, counts: binary>"
_PARTIAL_COUNTS_SCHEMA = f"shard long, grams {_PACKED_NGRAMS_TYPE}"
_MERGED_COUNTS_SCHEMA = f"stored {_PACKED_NGRAMS_TYPE}, totals binary, suffixes {_PACKED_NGRAMS_TYPE}, histogram array<struct<count: long, n_grams: long>>"
_ENTRY_SCHEMA = (
    "key long, uses long, value double, scale double, lower_keys array<long>"
)

_NGRAM_BATCH_SIZE = 1_000_000
_MAX_BLOOM_FILTER_CELLS = 2**21
# Large shuffles are split into this many passes, so only one pass's data is on disk at a time.
_N_PARTS = 2

_NgramCounts = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class NgramShape:
    """Size settings for an n-gram model.

    Discounts, context totals and continuation counts are always computed from every n-gram in the corpus. By
    default nothing is pruned. A higher ``min_count`` keeps all unigrams but prunes higher-order n-grams with a
    lower count, and reassigns their probability mass to the next lower order.

    ``max_broadcast`` caps both the number of words and the number of weights broadcast. It does not affect scores.
    """

    order: int = 3
    min_count: int = 1
    max_broadcast: int = 1_000_000


class CommonWeights:
    """The broadcast part of a model: its most frequently used weights and a Bloom filter of the remaining keys."""

    def __init__(
        self,
        common_weights: pa.Table,
        bloom_filter: np.ndarray,
        oov_prob: float,
        order: int,
    ):
        self._keys = SortedHashes(common_weights["key"].to_numpy())
        self._weights = np.append(common_weights["weight"].to_numpy(), 0)
        self._sieve = bloom_filter
        self._unseen = round(math.log10(oov_prob) * WEIGHT_SCALE)
        self._order = order

    def weigh(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, pa.ListArray]:
        """Return the summed broadcast weights per token and the candidate rare keys per text of a ragged array."""
        keys = _keys_by_order(_extract_ngrams(words, offsets, self._order))
        indices = self._keys.find(keys.ravel())
        miss_indices = np.flatnonzero(indices < 0)
        missing_keys = keys.ravel()[miss_indices]
        in_filter = (
            self._sieve[(missing_keys >> 6) % len(self._sieve)] >> (missing_keys & 63)
            & 1
        ).astype(bool)
        rare_keys = list_array(
            missing_keys[in_filter],
            np.searchsorted(miss_indices[in_filter], offsets * keys.shape[1]),
        )
        return (
            self._unseen + self._weights[indices].reshape(keys.shape).sum(axis=1),
            rare_keys,
        )

    def weigh_texts(self, texts: pa.Array) -> list:
        """Compute the ``TEXT_WEIGHTS_SCHEMA`` columns for each text."""
        words, offsets = compute_word_keys(texts)
        weights, rare_keys = self.weigh(words, offsets)
        return [np.diff(offsets), row_sums(weights, offsets), rare_keys]


@dataclass(frozen=True)
class KneserNey:
    """A trained model: the full ``weights`` table and the ``common`` subset to broadcast."""

    weights: DataFrame
    common: CommonWeights

    def with_log_perplexity(
        self, text_weights: DataFrame, workspace: Workspace
    ) -> DataFrame:
        """Replace the ``TEXT_WEIGHTS_SCHEMA`` columns with log10 per-token perplexity, including the end token."""
        text_weights = workspace.materialize(
            text_weights.withColumn("row", monotonically_increasing_id())
        )
        lookup_keys = text_weights.select("row", explode("rare_keys").alias("key"))

        def sum_rare_weights(pass_index: int) -> DataFrame:
            in_pass = pmod("key", lit(_N_PARTS)) == pass_index
            matched = look_up(
                lookup_keys.filter(in_pass),
                self.weights.filter(in_pass).drop("uses"),
                ["key"],
                how="inner",
            )
            return workspace.materialize(
                matched.groupBy("row").agg(F.sum("weight").alias("weight"))
            )

        rare_weights = (
            union_all(map(sum_rare_weights, range(_N_PARTS)))
            .groupBy("row")
            .agg(F.sum("weight").alias("rare_weight"))
        )
        log_probability = (
            col("common_weight") + coalesce("rare_weight", lit(0))
        ) / WEIGHT_SCALE
        scored = text_weights.join(rare_weights, "row", "left").withColumn(
            "log_perplexity", -log_probability / col("n_tokens")
        )
        return scored.drop(
            "row", "n_tokens", "common_weight", "rare_keys", "rare_weight"
        )


def train_kneser_ney(docs: DataFrame, shape: NgramShape = NgramShape()) -> KneserNey:
    """Train a model on all documents. It memorizes its training data, so only scores of held-out text are unbiased.

    The model stays materialized until the Spark application ends.
    """
    with Workspace(docs.sparkSession, "ngrams") as workspace:
        entries, oov_prob = _build_entries(
            select_texts(docs).select("text"), shape, workspace
        )
        weights = materialize_for_application(_weights(entries, shape.order))
    common_weights = _select_most_used(weights, shape.max_broadcast)
    rare_weights = (
        weights.filter(col("uses") < common_weights["uses"][-1].as_py())
        if len(common_weights)
        else weights
    )
    return KneserNey(
        weights,
        CommonWeights(common_weights, _sieve(rare_weights), oov_prob, shape.order),
    )


def compute_word_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash (at least 2**62) per ASCII-lowercased word, with ``END`` after each text, and the text offsets."""
    words = TokenizedTexts(texts, lower=True)
    keys = (words.hashes() >> 2).view(np.int64) | 2**62
    return np.insert(keys, words.offsets[1:], END), words.offsets + np.arange(
        len(words.offsets)
    )


def build_word_codes(texts: DataFrame, limit: int) -> tuple[int, Broadcast]:
    """Return the token count and a broadcast codec that shortens up to ``limit`` words; the rest keep their keys."""
    with Workspace(texts.sparkSession, "words") as workspace:
        word_counts = (
            texts.mapInArrow(_count_words, "key long, uses long")
            .groupBy("key")
            .agg(F.sum("uses").alias("uses"))
        )
        word_counts = workspace.materialize(word_counts)
        return word_counts.agg(F.sum("uses")).first()[0] or 0, share(
            texts.sparkSession, _WordCodec(word_counts, limit)
        )


def estimate_discounts(count_histogram: dict[int, int]) -> np.ndarray:
    """Estimate the discounts for counts of 1, 2 and 3+, falling back to half of each if the data is too sparse."""
    counts = np.arange(1, 4)
    n = np.array([count_histogram.get(count, 0) for count in range(1, 5)], np.float64)
    if n.all():
        discounts = counts - (counts + 1) * n[0] / (n[0] + 2 * n[1]) * n[1:] / n[:-1]
        if (discounts > 0).all():
            return discounts
    return counts / 2


class _WordCodec:
    """Dictionary encoding to reduce shuffle size: frequent words map to their rank, and others keep their full key."""

    def __init__(self, counts: DataFrame, limit: int):
        self._keys = np.append(
            END,
            _select_most_used(counts.filter(col("key") != END), limit)[
                "key"
            ].to_numpy(),
        )
        self._ranks = SortedHashes(self._keys)

    def encode(self, keys: np.ndarray) -> np.ndarray:
        ranks = self._ranks.find(keys)
        return np.where(ranks < 0, keys, ranks)

    def decode(self, codes: np.ndarray) -> np.ndarray:
        return np.where(
            codes < len(self._keys), self._keys.take(codes, mode="clip"), codes
        )


def _build_entries(
    texts: DataFrame, shape: NgramShape, workspace: Workspace
) -> tuple[DataFrame, float]:
    """Return the model entries for all orders and the out-of-vocabulary (OOV) probability.

    Lower orders use continuation counts: the number of distinct words that precede the n-gram.
    """
    spark = texts.sparkSession
    n_tokens, codec = build_word_codes(texts, shape.max_broadcast)
    n_shards = math.ceil(
        max(n_tokens / _NGRAM_BATCH_SIZE, 4 * get_shuffle_parallelism(spark)) / _N_PARTS
    )

    source, entries = texts, []
    with Workspace(spark, "counts") as counts_workspace:
        for length in range(shape.order, 0, -1):
            shards, pass_counts = _NgramShards(n_shards, length, shape.min_count), []
            for pass_index in range(_N_PARTS):
                is_highest_order = length == shape.order
                partial_counts = (
                    shards.text_counts(source, codec, pass_index)
                    if is_highest_order
                    else shards.suffix_counts(source, pass_index)
                )
                pass_counts.append(
                    counts_workspace.materialize(shards.merged(partial_counts))
                )
            source = union_all(pass_counts)
            # Safe to collect: there are few distinct counts, since their sum cannot exceed the token count.
            histogram = dict(
                source.select(inline("histogram"))
                .groupBy("count")
                .sum("n_grams")
                .collect()
            )
            entries.append(shards.entries(source, histogram, codec))
        return workspace.materialize(union_all(entries)), _unigram_base(histogram)[1]


def _weights(entries: DataFrame, order: int) -> DataFrame:
    """Return ``key``, ``uses`` and ``weight`` per entry. An n-gram's weight is its log probability gain over backoff."""
    entry_cols = ["key", "uses", "value", "scale"]
    exploded = entries.select(
        *entry_cols, posexplode("lower_keys").alias("place", "lower_key")
    )
    joined = look_up(
        exploded,
        entries.select("key", "value").toDF("lower_key", "lower_value"),
        ["lower_key"],
    )
    lower_values = [
        F.max(when(col("place") == position, col("lower_value")))
        for position in range(2 * order - 1)
    ]
    backoff_prob = lower_values[0]
    for position in range(1, 2 * order - 3, 2):
        backoff_prob = coalesce(
            lower_values[position], lit(1.0)
        ) * backoff_prob + coalesce(lower_values[position + 1], lit(0.0))

    ratio = col("value") / col("scale")
    higher_order_factors = joined.groupBy(*entry_cols).agg(
        (1 + ratio / backoff_prob).alias("factor")
    )
    factors = (
        entries.filter(size("lower_keys") == 0)
        .select(*entry_cols, ratio.alias("factor"))
        .unionByName(higher_order_factors)
    )
    return factors.select(
        "key", "uses", rint(log10("factor") * WEIGHT_SCALE).cast("long").alias("weight")
    )


def _sieve(weights: DataFrame) -> np.ndarray:
    """Build a Bloom filter of 64-bit cells with one bit set per key. False positives match nothing in the join."""
    bloom_filter = np.zeros(min(weights.count() + 1, _MAX_BLOOM_FILTER_CELLS), np.int64)
    cell_index = pmod(shiftright("key", 6), lit(len(bloom_filter))).alias("cell")
    nonzero_cells = weights.groupBy(cell_index).agg(
        expr("bit_or(shiftleft(1L, int(key & 63)))").alias("bits")
    )
    with Workspace(weights.sparkSession, "sieve") as workspace:
        cell_indices, bitmasks = workspace.materialize(nonzero_cells).toArrow().columns
    bloom_filter[cell_indices.to_numpy()] = bitmasks.to_numpy()
    return bloom_filter


@dataclass(frozen=True)
class _NgramShards:
    """Partitions n-grams of one ``length`` into ``count`` shards, co-located by context except for unigrams."""

    count: int
    length: int
    min_count: int

    def deal(
        self, ngram_counts: Iterable[_NgramCounts], pass_index: int
    ) -> Iterator[pa.RecordBatch]:
        def filter_to_pass(ngrams: np.ndarray, counts: np.ndarray) -> _NgramCounts:
            indices = np.flatnonzero(
                mix64(ngrams[:, _pivot_index(self.length)]) % _N_PARTS == pass_index
            )
            return ngrams.take(indices, axis=0), counts[indices]

        for chunks in batch_by_size(
            starmap(filter_to_pass, ngram_counts),
            _NGRAM_BATCH_SIZE,
            lambda chunk: len(chunk[1]),
        ):
            ngrams, counts = _merge_ngram_counts(chunks)
            # N-grams that share a pivot compress best together. The word of rank r accounts for at most 1/r of
            # the tokens, which determines how many shards its contexts must be salted across to avoid skew.
            pivots = ngrams[:, _pivot_index(self.length)]
            salts = hash_ngrams(ngrams[:, :-1]) % (self.count // (pivots + 1) + 1)
            shard_ids = (
                mix64(mix64(pivots).view(np.int64) + salts) % self.count
            ).astype(np.min_scalar_type(self.count))
            sort_indices = np.argsort(shard_ids, kind="stable")
            offsets = run_offsets(shard_ids[sort_indices])
            packed = _pack_ngrams(
                ngrams.take(sort_indices, axis=0), counts[sort_indices], offsets
            )
            yield pa.record_batch(
                {
                    "shard": shard_ids[sort_indices[offsets[:-1]]].astype(np.int64),
                    "grams": packed,
                }
            )

    def merged(self, partial_counts: DataFrame) -> DataFrame:
        """Merge each shard into its retained n-grams and context totals, plus the unpruned suffixes and histogram."""

        def merge_shard(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            ngrams = np.empty((0, self.length), np.int64)
            counts = np.empty(0, np.int64)
            for chunks in batch_by_size(batches, 4 * _NGRAM_BATCH_SIZE):
                ngrams, counts = _merge_ngram_counts(
                    [
                        (ngrams, counts),
                        *(self._unpacked(chunk["grams"]) for chunk in chunks),
                    ]
                )
            keep_mask = counts >= (self.min_count if self.length > 1 else 1)
            context_keys = hash_ngrams(ngrams[:, :-1])
            distinct_contexts, context_totals = count_values(context_keys, counts)
            context_totals = context_totals[
                np.searchsorted(distinct_contexts, context_keys[keep_mask])
            ]
            suffixes = ngrams[:, 1:] if self.length > 1 else ngrams[:0]
            histogram = pa.StructArray.from_arrays(
                count_values(counts), ["count", "n_grams"]
            )
            yield pa.record_batch(
                {
                    "stored": _pack_ngrams(ngrams[keep_mask], counts[keep_mask]),
                    "totals": pack(context_totals, np.array([0, len(context_totals)])),
                    "suffixes": _pack_ngrams(
                        *_merge_ngram_counts(
                            [(suffixes, np.ones(len(suffixes), np.int64))]
                        )
                    ),
                    "histogram": list_array(histogram, np.array([0, len(histogram)])),
                }
            )

        return partial_counts.groupBy("shard").applyInArrow(
            merge_shard, _MERGED_COUNTS_SCHEMA
        )

    def text_counts(
        self, texts: DataFrame, codec: Broadcast, pass_index: int
    ) -> DataFrame:
        """Compute partial n-gram counts from the texts."""

        def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tokenized = (compute_word_keys(batch["text"]) for batch in slices(batches))
            encoded_ngrams = (
                _extract_ngrams(codec.value.encode(keys), offsets, self.length)
                for keys, offsets in tokenized
            )
            return self.deal(
                ((ngrams, np.ones(len(ngrams), np.int64)) for ngrams in encoded_ngrams),
                pass_index,
            )

        return texts.mapInArrow(count_ngrams, _PARTIAL_COUNTS_SCHEMA)

    def suffix_counts(
        self, higher_order_counts: DataFrame, pass_index: int
    ) -> DataFrame:
        """Compute partial continuation counts from the merged shards of the next higher order."""

        def count_suffixes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            packed_suffixes = (
                batch["suffixes"].slice(row, 1)
                for batch in batches
                for row in range(len(batch))
            )
            return self.deal(map(self._unpacked, packed_suffixes), pass_index)

        return higher_order_counts.select("suffixes").mapInArrow(
            count_suffixes, _PARTIAL_COUNTS_SCHEMA
        )

    def entries(
        self, merged_counts: DataFrame, histogram: dict[int, int], codec: Broadcast
    ) -> DataFrame:
        """Build the model entries for the stored n-grams and their contexts.

        A context's ``value`` is its backoff weight. For an n-gram, ``value`` is its discounted probability and
        ``scale`` is its context's backoff weight. For a unigram, they are its full probability and the OOV probability.
        """
        discounts, (total_count, oov_prob) = estimate_discounts(
            histogram
        ), _unigram_base(histogram)

        def build_shard_entries(shard: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            (ngrams, counts), context_totals = (
                self._unpacked(shard["stored"]),
                unpack(shard["totals"])[0],
            )
            ngrams = codec.value.decode(ngrams)
            discounted_counts = counts - discounts[np.minimum(counts, 3) - 1]
            if self.length == 1:
                yield _make_entry_batch(
                    hash_ngrams(ngrams),
                    counts,
                    discounted_counts / total_count + oov_prob,
                    np.full(len(ngrams), oov_prob),
                )
                return
            context_keys, first_indices, context_indices = np.unique(
                _hash_contexts(ngrams), return_index=True, return_inverse=True
            )
            backoff_weights = (
                1
                - np.bincount(context_indices, discounted_counts)
                / context_totals[first_indices]
            )
            yield _make_entry_batch(
                context_keys,
                context_totals[first_indices],
                backoff_weights,
                np.ones(len(backoff_weights)),
            )
            lower_keys = _keys_by_order(ngrams[:, 1:])
            yield _make_entry_batch(
                hash_ngrams(ngrams),
                counts,
                discounted_counts / context_totals,
                backoff_weights[context_indices],
                lower_keys,
            )

        def build_partition_entries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(len(batch)):
                    yield from filter(len, build_shard_entries(batch.slice(row, 1)))

        return merged_counts.select("stored", "totals").mapInArrow(
            build_partition_entries, _ENTRY_SCHEMA
        )

    def _unpacked(self, packed: pa.StructArray) -> _NgramCounts:
        pivots, other_words, counts = packed.flatten()
        pivots = unpack_sorted(pivots)[0]
        other_words = unpack(other_words)[0].reshape(len(pivots), self.length - 1)
        return (
            np.insert(other_words, _pivot_index(self.length), pivots, axis=1),
            unpack(counts)[0],
        )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunks in batch_by_size(
        (compute_word_keys(batch["text"])[0] for batch in slices(batches)),
        4 * _NGRAM_BATCH_SIZE,
        len,
    ):
        yield pa.record_batch(
            list(count_values(np.concatenate(chunks))), names=["key", "uses"]
        )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def _pivot_index(length: int) -> int:
    """Return the index of the word used as the n-gram sort key: the last context word, or 0 for unigrams."""
    return max(length - 2, 0)


def _merge_ngram_counts(partial_counts: list[_NgramCounts]) -> _NgramCounts:
    """Return the distinct n-grams, sorted by pivot, and their summed counts."""
    ngrams, counts = (np.concatenate(column) for column in zip(*partial_counts))
    keys = hash_ngrams(ngrams)
    sort_indices = np.argsort(keys)
    group_offsets = run_offsets(keys[sort_indices])
    first_indices = sort_indices[group_offsets[:-1]]
    pivot_order = np.argsort(ngrams[first_indices, _pivot_index(ngrams.shape[1])])
    return (
        ngrams.take(first_indices[pivot_order], axis=0),
        row_sums(counts[sort_indices], group_offsets)[pivot_order],
    )


def _pack_ngrams(
    ngrams: np.ndarray, counts: np.ndarray, offsets: np.ndarray | None = None
) -> pa.StructArray:
    """Pack n-grams into one row per ``offsets`` range (a single row by default). Each must be sorted by pivot."""
    offsets = np.array([0, len(ngrams)]) if offsets is None else offsets
    length = ngrams.shape[1]
    pivots = (pack_sorted if len(ngrams) else pack)(
        ngrams[:, _pivot_index(length)], offsets
    )
    other_words = pack(
        np.delete(ngrams, _pivot_index(length), axis=1).ravel(), offsets * (length - 1)
    )
    return pa.StructArray.from_arrays(
        [pivots, other_words, pack(counts, offsets)], ["pivots", "others", "counts"]
    )


def _make_entry_batch(
    keys: np.ndarray,
    uses: np.ndarray,
    values: np.ndarray,
    scales: np.ndarray,
    lower_keys: np.ndarray | None = None,
) -> pa.RecordBatch:
    lower_keys = (
        np.empty((len(keys), 0), np.int64) if lower_keys is None else lower_keys
    )
    lower_key_lists = list_array(
        lower_keys.ravel(), np.arange(len(keys) + 1) * lower_keys.shape[1]
    )
    return pa.record_batch(
        {
            "key": keys,
            "uses": uses,
            "value": values,
            "scale": scales,
            "lower_keys": lower_key_lists,
        }
    )


def _unigram_base(count_histogram: dict[int, int]) -> tuple[int, float]:
    """Return the total count and each word's uniform share of the discounted mass, including the OOV word."""
    discounts = estimate_discounts(count_histogram)
    sorted_bins = sorted(count_histogram.items())
    total_count = sum(count * n_words for count, n_words in sorted_bins)
    total_discount = sum(
        discounts[min(count, 3) - 1] * n_words for count, n_words in sorted_bins
    )
    return total_count, (
        total_discount / total_count / (sum(count_histogram.values()) + 1)
        if total_count
        else 1.0
    )


def _select_most_used(df: DataFrame, limit: int) -> pa.Table:
    """Collect at most ``limit`` rows by descending ``uses``. Tied rows are either all included or all excluded."""
    min_uses = _find_count_threshold(dict(df.groupBy("uses").count().collect()), limit)
    return (
        df.filter(col("uses") >= min_uses)
        .toArrow()
        .sort_by([("uses", "descending"), ("key", "ascending")])
    )


def _find_count_threshold(count_histogram: dict[int, int], limit: int) -> int:
    n_rows = 0
    for count in sorted(count_histogram, reverse=True):
        n_rows += count_histogram[count]
        if n_rows > limit:
            return count + 1
    return 1


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each n-gram's words and length."""
    length = ngrams.shape[1]
    hashes = np.full(len(ngrams), length, np.uint64)
    for words, multiplier in zip(ngrams.T, odd_multipliers(length, length)):
        hashes += words.view(np.uint64) * multiplier
    return mix64(hashes).view(np.int64)


def _hash_contexts(ngrams: np.ndarray) -> np.ndarray:
    return ~hash_ngrams(ngrams[:, :-1])


def _keys_by_order(ngrams: np.ndarray) -> np.ndarray:
    """Return each n-gram's lookup keys: its last word's key, then the context and n-gram keys of each longer suffix."""
    keys = [hash_ngrams(ngrams[:, -1:])]
    for length in range(2, ngrams.shape[1] + 1):
        keys += [_hash_contexts(ngrams[:, -length:]), hash_ngrams(ngrams[:, -length:])]
    return np.stack(keys, axis=1)


def _extract_ngrams(words: np.ndarray, offsets: np.ndarray, length: int) -> np.ndarray:
    """Return the n-gram ending at each word, left-padding each text with ``END``."""
    ngrams = np.stack([np.roll(words, lag) for lag in reversed(range(length))], axis=1)
    for lag in range(1, length):
        ngrams[
            concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), lag)), -1 - lag
        ] = END
    return ngrams
