"""Split a corpus into two folds and score each with the other's unpruned Kneser-Ney model, without storing either model.

An unpruned model is many times larger than its training texts. Instead, token blocks send their n-grams as requests
to shards, which count both folds and respond with the other fold's n-gram count and context statistics. Responses
preserve request order, so they need no join keys. A shard's n-gram suffixes provide the continuation counts for the
next lower order.

Context statistics (the ``followers`` column) are four numbers about the words that follow a context: the total by
which their counts exceed three, and how many have a count of one, two, and three or more. Hot contexts, made up of
the most frequent words, are spread across many shards, and Spark aggregates their statistics.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardcast.llm.arrays import (
    list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    run_offsets,
    count_values,
)
from wardcast.llm.execution import (
    Workspace,
    batch_by_size,
    materialize_for_application,
    share,
    slices,
)
from wardcast.llm.kneser_ney import (
    WEIGHT_SCALE,
    NgramShape,
    estimate_discounts,
    hash_ngrams,
    union_all,
    build_word_codes,
    compute_word_keys,
)
from wardcast.llm.packing import (
    PACKED_CODES_SCHEMA,
    pack,
    pack_codes,
    unpack,
    unpack_codes,
)
from wardcast.llm.parcels import BUNDLE_SCHEMA, ShuffleRouter
from wardcast.llm.vocabulary import END
from wardcast.sources.folders import Folder

_SUMS_SCHEMA = "sums array<struct<length int, cell int, amount long>>"
# ``kind`` identifies what each row holds: a response bundle, a suffix bundle, or partial sums.
_SHARD_RESULT_SCHEMA = f"kind string, {BUNDLE_SCHEMA}, {_SUMS_SCHEMA}"
# Small row groups let a read of one partition skip the other partitions' bundles.
_DATA_SKIPPING_OPTIONS = {
    "parquet.block.size": 2**18,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}
# Sentinel block id for counts that need no response.
_NO_BLOCK = -1

_BLOCK_TOKENS = 1_200_000
_SHARD_TOKENS = 500_000
# A large shuffle is split into up to eight logical partitions, only one of which is on disk at a time.
_PARTITION_BITS = 3
_PART_TOKENS = 8_000_000
_POSITION_BITS = 24
_HOT_BITS = 12
_N_HOT_CONTEXTS = 2**_HOT_BITS


def cross_score_texts(
    texts: DataFrame,
    compute: Callable[[pa.RecordBatch], Sequence],
    added_schema: str,
    keep: Sequence[str],
) -> DataFrame:
    """Apply ``compute`` to ``select_texts`` output like ``map_texts``, and add each text's ``log_perplexity``.

    The score matches that of a ``train_kneser_ney`` model trained on the texts with the opposite hash parity.
    """
    spark, shape = texts.sparkSession, NgramShape()
    n_tokens, codes = build_word_codes(texts.select("text"), shape.max_broadcast)
    n_partitions = min(n_tokens // _PART_TOKENS + 1, 2**_PARTITION_BITS)
    n_shards = max(
        math.ceil(n_tokens / _SHARD_TOKENS / n_partitions),
        spark.sparkContext.defaultParallelism,
    )
    doc_schema = StructType(
        [texts.schema[name] for name in keep] + StructType.fromDDL(added_schema).fields
    ).toNullable()

    def build_doc_structs(batch: pa.RecordBatch) -> pa.StructArray:
        return pa.record_batch(
            [*(batch[name] for name in keep), *compute(batch)], doc_schema.names
        ).to_struct_array()

    def build_fold_blocks(fold: int) -> DataFrame:
        fold_texts = texts.where(pmod("text_hash", lit(2)) == fold).select(
            *keep, "text"
        )
        return _build_token_blocks(
            fold_texts, codes, build_doc_structs, doc_schema
        ).withColumn("half", lit(fold))

    with Workspace(spark, "halves") as workspace:
        blocks = workspace.materialize(
            union_all(map(build_fold_blocks, (0, 1))).withColumn(
                "id", monotonically_increasing_id()
            )
        )
        codes.destroy()
        ids, n_distinct = (
            blocks.select("id", "n_distinct").toArrow().sort_by("id").columns
        )
        block_ids = spark.createDataFrame(
            pa.table({"id": ids, "block": np.arange(len(ids), dtype=np.int32)})
        )
        blocks = blocks.join(broadcast(block_ids), "id")
        response_router = ShuffleRouter(
            spark, "block", max(math.ceil(len(ids) / n_partitions), 1)
        )

        # A block requests each distinct word only once, so unigrams need just one partition.
        n_unigram_shards = max(
            math.ceil(n_distinct.to_numpy().sum() / _SHARD_TOKENS), n_shards
        )
        levels = [
            _Level(
                1,
                1,
                ShuffleRouter(spark, "shard", n_unigram_shards),
                response_router,
                None,
            )
        ]
        for length in range(2, shape.order + 1):
            levels.append(
                _Level(
                    length,
                    n_partitions,
                    ShuffleRouter(spark, "shard", n_shards),
                    response_router,
                    levels[-1],
                )
            )
        return _score_blocks(
            blocks,
            _compute_shard_results(blocks, levels, workspace),
            levels,
            doc_schema,
        )


def _build_token_blocks(
    texts: DataFrame,
    codes: Broadcast,
    build_doc_structs: Callable,
    doc_schema: StructType,
) -> DataFrame:
    """Pack whole texts into blocks, each a row with their ``tokens`` and ``documents`` from ``build_doc_structs``."""

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = (
            (
                codes.value.encode(compute_word_keys(batch["text"])[0]),
                build_doc_structs(batch),
            )
            for batch in slices(batches)
        )
        for chunks in batch_by_size(
            encoded, _BLOCK_TOKENS, lambda chunk: len(chunk[0])
        ):
            tokens, documents = zip(*chunks)
            tokens = np.concatenate(tokens)
            documents = _to_single_row_list(pa.concat_arrays(documents))
            packed = pack_codes(tokens, lengths_to_offsets([len(tokens)]))
            n_distinct = len(_factorize_tokens(tokens)[0])
            yield pa.record_batch(
                {"tokens": packed, "n_distinct": [n_distinct], "documents": documents}
            )

    return texts.mapInArrow(
        pack_blocks,
        f"tokens {PACKED_CODES_SCHEMA}, n_distinct long, documents array<{doc_schema.simpleString()}>",
    )


def _compute_shard_results(
    blocks: DataFrame, levels: Sequence["_Level"], workspace: Workspace
) -> Folder:
    """Write all shards' ``answers`` and ``sums`` to a folder. Down to bigrams, a suffix is in its n-gram's partition."""
    spark, (unigram_level, *higher_levels) = blocks.sparkSession, levels
    results_dir = Folder(spark, workspace.path("answered"))

    def process_level(
        level: _Level, counts: DataFrame | None, partition: int, staging: Workspace
    ) -> DataFrame:
        """Persist a partition's responses and sums, and return its suffixes, valid only while ``staging`` is open."""
        name = f"{level.length}-{partition}"
        results = level.answered(blocks, counts, partition)
        staged_dir = staging.write(
            results.write.partitionBy("kind").options(**_DATA_SKIPPING_OPTIONS), name
        )
        for kind in ("answers", "sums", "suffixes"):
            (staged_dir / f"kind={kind}").make()
        for kind in ("answers", "sums"):
            (staged_dir / f"kind={kind}").publish_as(results_dir / kind / name)
        return _read_folder(staged_dir / "kind=suffixes", BUNDLE_SCHEMA)

    def accumulate_unigram_counts(
        partition: int, output_workspace: Workspace
    ) -> DataFrame:
        """Process partitions 0 through ``partition``, keeping only per-word totals of their suffixes on disk."""
        with Workspace(spark, "part") as staging:
            previous_counts, suffixes = (
                [accumulate_unigram_counts(partition - 1, staging)] if partition else []
            ), None
            for level in reversed(higher_levels):
                suffixes = process_level(level, suffixes, partition, staging)
            return output_workspace.materialize(
                unigram_level.added_up(union_all([*previous_counts, suffixes]))
            )

    with Workspace(spark, "words") as unigram_workspace:
        process_level(
            unigram_level,
            accumulate_unigram_counts(levels[-1].n_parts - 1, unigram_workspace),
            0,
            unigram_workspace,
        )
    return results_dir


def _score_blocks(
    blocks: DataFrame,
    results_dir: Folder,
    levels: Sequence["_Level"],
    doc_schema: StructType,
) -> DataFrame:
    """Return each block's documents with their ``log_perplexity``."""
    # Per order and fold: the statistics of each hot context, then the number of n-grams with counts of one to four.
    sums = np.zeros((len(levels), _N_HOT_CONTEXTS + 1, 2, 4), np.int64)
    aggregated = (
        _read_folder(results_dir / "sums", _SUMS_SCHEMA)
        .select(inline("sums"))
        .groupBy("length", "cell")
        .sum("amount")
    )
    lengths, cells, amounts = (
        column.to_numpy() for column in aggregated.toArrow().columns
    )
    sums.reshape(len(levels), -1)[lengths - 1, cells] = amounts
    broadcast_sums = share(blocks.sparkSession, sums)
    router = levels[0].back
    all_responses = _read_folder(results_dir / "answers", BUNDLE_SCHEMA)

    def score_block(block: pa.RecordBatch, responses: pa.RecordBatch) -> pa.RecordBatch:
        tokens = unpack_codes(block["tokens"])[0]
        other_fold_sums = broadcast_sums.value[:, :, 1 - block["half"][0].as_py()]
        (words, word_indices), vocab_size = (
            _factorize_tokens(tokens),
            other_fold_sums[0, 0, 1:].sum(),
        )
        probabilities = np.full(len(words), 1 / (vocab_size + 1))
        levels[0].interpolate(probabilities, words, responses, other_fold_sums[0])
        probabilities = probabilities[word_indices]
        for level, level_sums in zip(levels[1:], other_fold_sums[1:]):
            level.interpolate(probabilities, tokens, responses, level_sums)
        offsets = np.append(0, np.flatnonzero(tokens == END) + 1)
        scaled_log_probs = row_sums(
            np.rint(np.log10(probabilities) * WEIGHT_SCALE).astype(np.int64), offsets
        )
        documents = pa.RecordBatch.from_struct_array(block["documents"].flatten())
        return documents.append_column(
            "log_perplexity",
            pa.array(-scaled_log_probs / WEIGHT_SCALE / np.diff(offsets)),
        )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks_by_id, bundles = {}, []
        for batch in batches:
            rows = batch.filter(batch["block"].is_valid())
            blocks_by_id |= {
                block_id: rows.slice(row, 1)
                for row, block_id in enumerate(rows["block"].to_pylist())
            }
            bundles.append(batch.select(["parcels"]).drop_null())
        for responses in router.by_target(bundles):
            yield score_block(blocks_by_id[responses["block"][0].as_py()], responses)

    def score_partition(partition: int) -> DataFrame:
        rows = router.delivered(
            all_responses.coalesce(router.n_tasks),
            partition,
            beside=blocks.coalesce(router.n_tasks),
        )
        return materialize_for_application(
            rows.mapInArrow(
                score_batches,
                StructType(list(doc_schema)).add("log_perplexity", "double"),
            )
        )

    return union_all(map(score_partition, range(levels[-1].n_parts)))


def _read_folder(folder: Folder, schema: str) -> DataFrame:
    return folder.spark.read.schema(schema).parquet(
        folder.path, recursiveFileLookup=True
    )


def _tag_batch(kind: str, batch: pa.RecordBatch, schema: pa.Schema) -> pa.RecordBatch:
    """Add a ``kind`` column to the batch and fill the schema's remaining columns with nulls."""
    columns = {field.name: pa.nulls(len(batch), field.type) for field in schema}
    return pa.record_batch(
        columns
        | dict(zip(batch.schema.names, batch.columns), kind=pa.repeat(kind, len(batch)))
    )


class _ShardedNgrams:
    """N-grams sorted by shard, with nearly all duplicates combined. The order is deterministic for a given input."""

    def __init__(self, grams: np.ndarray, n_partitions: int, n_shards: int):
        hashes = hash_ngrams(grams).view(np.uint64)
        routing_hashes = np.where(
            _get_hot_context_ids(grams) < 0,
            hash_ngrams(grams[:, :-1]).view(np.uint64),
            hashes,
        )
        low_bits = 64 - _POSITION_BITS
        index_bits = len(grams).bit_length()
        partitions = _assign_partitions(grams[:, -2:][:, 0], n_partitions).astype(
            np.uint64
        )
        shard_keys = (
            partitions << 64 - _PARTITION_BITS | routing_hashes >> _PARTITION_BITS
        ) >> low_bits
        tiebreakers = (
            hashes << index_bits | np.arange(len(grams), dtype=np.uint64)
        ) & (2**low_bits - 1)
        sorted_keys = np.sort(shard_keys << low_bits | tiebreakers)

        self.order = (sorted_keys & (2**index_bits - 1)).view(np.int64)
        runs = run_offsets(hashes[self.order])
        self.firsts = self.order[runs[:-1]]
        self.counts = np.diff(runs)
        self.grams = grams.take(self.firsts, axis=0)
        shards = (sorted_keys[runs[:-1]] >> low_bits).view(
            np.int64
        ) * n_shards >> _POSITION_BITS - _PARTITION_BITS
        self.offsets = run_offsets(shards)
        self.shards = shards[self.offsets[:-1]]

    def sent(
        self, block_id: int, fold: int, are_counted: bool = True
    ) -> pa.RecordBatch:
        """Build one message per destination shard."""
        return _build_shard_batch(
            self.shards,
            block_id,
            fold,
            self.grams,
            self.counts * are_counted,
            self.offsets,
        )


@dataclass(frozen=True)
class _Level:
    """N-grams of one ``length``, in ``n_parts`` partitions of consecutive ``shards``. ``back`` routes responses to blocks."""

    length: int
    n_parts: int
    shards: ShuffleRouter
    back: ShuffleRouter
    lower: "_Level | None"

    def answered(
        self, blocks: DataFrame, counts: DataFrame | None, partition: int
    ) -> DataFrame:
        """Compute one partition's shard results from the ``counts`` bundles if given, or else by counting tokens."""
        is_highest_order = counts is None

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row, sender in enumerate(
                    zip(batch["block"].to_pylist(), batch["half"].to_pylist())
                ):
                    tokens = unpack_codes(batch["tokens"].slice(row, 1))[0]
                    tokens = tokens if self.length > 1 else _factorize_tokens(tokens)[0]
                    positions = np.flatnonzero(self._parts(tokens) == partition)
                    yield self._questions(tokens, positions).sent(
                        *sender, are_counted=is_highest_order
                    )

        def process_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            results = [
                self._answer(rows.sort_by([("block", "descending")]))
                for rows in self.shards.by_target(batches)
            ]
            if not results:
                return
            responses, sums, suffixes = zip(*results)
            sums = np.sum(sums, axis=0)
            cells = np.flatnonzero(sums).astype(np.int32)
            sums = pa.record_batch(
                {
                    "length": np.full_like(cells, self.length),
                    "cell": cells,
                    "amount": sums[cells],
                }
            )
            yield _tag_batch(
                "sums",
                pa.record_batch({"sums": _to_single_row_list(sums.to_struct_array())}),
                schema,
            )
            yield from (
                _tag_batch("answers", bundles, schema)
                for bundles in self.back.bundled(responses)
            )
            if self.lower:
                suffixes = self.lower.shards.bundled(chain.from_iterable(suffixes))
                yield from (
                    _tag_batch("suffixes", bundles, schema) for bundles in suffixes
                )

        schema = to_arrow_schema(StructType.fromDDL(_SHARD_RESULT_SCHEMA))
        source_blocks = blocks.select("block", "half", "tokens").coalesce(
            self.shards.n_tasks
        )
        messages = source_blocks.mapInArrow(
            lambda batches: self.shards.bundled(build_requests(batches)), BUNDLE_SCHEMA
        )
        messages = messages if is_highest_order else messages.unionByName(counts)
        return self.shards.delivered(messages, partition).mapInArrow(
            process_shards, _SHARD_RESULT_SCHEMA
        )

    def added_up(self, counts: DataFrame) -> DataFrame:
        """Aggregate bundled unigram counts into one total per word and fold."""

        def sum_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows in self.shards.by_target(batches):
                for fold in rows["half"].unique().to_pylist():
                    fold_rows = rows.filter(rows["half"].to_numpy() == fold)
                    words, sums = count_values(
                        unpack_codes(fold_rows["grams"])[0],
                        unpack(fold_rows["counts"])[0],
                    )
                    yield _build_shard_batch(
                        fold_rows["shard"][:1],
                        _NO_BLOCK,
                        fold,
                        words[:, None],
                        sums,
                        lengths_to_offsets([len(words)]),
                    )

        return self.shards.delivered(counts, 0).mapInArrow(
            lambda batches: self.shards.bundled(sum_counts(batches)), BUNDLE_SCHEMA
        )

    def interpolate(
        self,
        probabilities: np.ndarray,
        tokens: np.ndarray,
        responses: pa.RecordBatch,
        sums: np.ndarray,
    ) -> None:
        """Interpolate this order with the next lower order's ``probabilities`` in place, given all the block's ``responses``."""
        responses = responses.filter(
            responses["length"].to_numpy() == self.length
        ).sort_by("shard")
        partitions = responses["shard"].to_numpy() // self.shards.n_targets
        token_partitions = self._parts(tokens)
        discounts = np.append(0, estimate_discounts(dict(enumerate(sums[-1], 1))))
        for partition in np.unique(partitions).tolist():
            positions, partition_responses = np.flatnonzero(
                token_partitions == partition
            ), responses.filter(partitions == partition)
            requests = self._questions(tokens, positions)
            counts, context_stats = (
                unpack(partition_responses[name])[0] for name in ("counts", "followers")
            )
            runs = _context_run_offsets(requests.grams, requests.offsets)
            context_stats = context_stats.reshape(-1, 4)
            hot_ids = _get_hot_context_ids(requests.grams)[runs[:-1]]
            context_stats[hot_ids >= 0] = sums[hot_ids[hot_ids >= 0]]

            (excess, n1, n2, n3_plus), context_ids = (
                context_stats.T,
                offsets_to_row_indices(runs),
            )
            totals = excess + n1 + 2 * n2 + 3 * n3_plus
            # An unseen context backs off entirely to the lower order.
            backoff_mass = np.where(
                totals > 0,
                discounts[1] * n1 + discounts[2] * n2 + discounts[3] * n3_plus,
                1,
            )
            numerators = (
                counts
                - discounts[np.minimum(counts, 3)]
                + backoff_mass[context_ids] * probabilities[positions[requests.firsts]]
            )
            probabilities[positions[requests.order]] = np.repeat(
                numerators / np.maximum(totals, 1)[context_ids], requests.counts
            )

    def _parts(self, tokens: np.ndarray) -> np.ndarray:
        """Return the partition of the n-gram ending at each token."""
        return np.roll(
            _assign_partitions(tokens, self.n_parts).astype(np.uint8),
            min(self.length - 1, 1),
        )

    def _questions(self, tokens: np.ndarray, positions: np.ndarray) -> _ShardedNgrams:
        """Extract and shard the n-grams ending at ``positions``, left-padding each text with ``END``."""
        words = [
            tokens.take(positions - lag, mode="wrap") for lag in range(self.length)
        ]
        for lag in range(2, self.length):
            words[lag][words[lag - 1] == END] = END
        return self._dealt(np.stack(words[::-1], axis=1))

    def _dealt(self, grams: np.ndarray) -> _ShardedNgrams:
        return _ShardedNgrams(grams, self.n_parts, self.shards.n_targets)

    def _answer(
        self, messages: pa.RecordBatch
    ) -> tuple[pa.RecordBatch, np.ndarray, list[pa.RecordBatch]]:
        """Compute one shard's responses, sums and suffixes. Requests from blocks must come first in ``messages``."""
        input_counts, offsets = unpack(messages["counts"])
        input_grams = unpack_codes(messages["grams"])[0].reshape(-1, self.length)
        folds = np.repeat(messages["half"].to_numpy(), np.diff(offsets))
        gram_ids, unique_indices = _factorize_keys(hash_ngrams(input_grams))
        grams = input_grams.take(unique_indices, axis=0)
        # Each n-gram and each context has two cells, one per fold.
        counts = np.bincount(2 * gram_ids + folds, input_counts, 2 * len(grams)).astype(
            np.int64
        )

        hot_ids, (context_ids, unique_context_indices) = _get_hot_context_ids(
            grams
        ), _factorize_keys(hash_ngrams(grams[:, :-1]))
        cells = np.repeat(
            2 * np.where(hot_ids < 0, _N_HOT_CONTEXTS + context_ids, hot_ids), 2
        )
        n_cells = 2 * (_N_HOT_CONTEXTS + len(unique_context_indices))
        cells[1::2] += 1
        context_stats = np.bincount(
            4 * cells + np.minimum(counts, 3), minlength=4 * n_cells
        ).reshape(-1, 4)
        context_stats[:, 0] = np.bincount(
            cells[counts > 3], counts[counts > 3] - 3, n_cells
        )
        histograms = [
            np.bincount(np.minimum(counts[fold::2], 5), minlength=5)[1:5]
            for fold in range(2)
        ]
        sums = np.append(context_stats[: 2 * _N_HOT_CONTEXTS], histograms)
        context_stats[: 2 * _N_HOT_CONTEXTS] = 0

        block_ids = messages["block"].filter(messages["block"].to_numpy() != _NO_BLOCK)
        offsets = offsets[: len(block_ids) + 1]
        other_fold_indices = 2 * gram_ids[: offsets[-1]] + 1 - folds[: offsets[-1]]
        runs = _context_run_offsets(input_grams[: offsets[-1]], offsets)
        requested_stats = context_stats.take(
            cells[other_fold_indices[runs[:-1]]], axis=0
        )
        responses = {
            "block": block_ids,
            "length": np.full(len(block_ids), self.length, np.int8),
            "shard": np.full(len(block_ids), messages["shard"][0].as_py(), np.int32),
            "counts": pack(counts[other_fold_indices], offsets),
            "followers": pack(
                requested_stats.ravel(), 4 * np.searchsorted(runs, offsets)
            ),
        }
        suffixes = (
            [self._suffixes(grams, counts, fold) for fold in range(2)]
            if self.lower
            else []
        )
        return pa.record_batch(responses), sums, suffixes

    def _suffixes(
        self, grams: np.ndarray, counts: np.ndarray, fold: int
    ) -> pa.RecordBatch:
        return self.lower._dealt(
            grams.compress(counts[fold::2] > 0, axis=0)[:, 1:]
        ).sent(_NO_BLOCK, fold)


def _build_shard_batch(
    shards,
    block_id: int,
    fold: int,
    grams: np.ndarray,
    counts: np.ndarray,
    offsets: np.ndarray,
) -> pa.RecordBatch:
    """Pack ragged n-grams and their counts into one message per shard."""
    return pa.record_batch(
        {
            "shard": np.array(shards, np.int32),
            "block": np.full(len(shards), block_id, np.int32),
            "half": np.full(len(shards), fold, np.int8),
            "grams": pack_codes(grams.ravel(), offsets * grams.shape[1]),
            "counts": pack(counts, offsets),
        }
    )


def _factorize_tokens(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct words and each token's index into them. Only words without a short code need sorting."""
    hashed_positions = np.flatnonzero(tokens >= 2**62)
    rare_words, inverse = np.unique(tokens[hashed_positions], return_inverse=True)
    slots = tokens + len(rare_words)
    slots[hashed_positions] = inverse
    is_used = np.zeros(slots.max() + 1, bool)
    is_used[slots] = True
    return (
        np.append(rare_words, np.flatnonzero(is_used[len(rare_words) :])),
        np.cumsum(is_used, dtype=np.int32).take(slots) - 1,
    )


def _assign_partitions(words: np.ndarray, n_partitions: int) -> np.ndarray:
    """Return the partition for n-grams whose context ends in each word. Fibonacci hashing spreads out frequent words."""
    return (words.astype(np.uint32) * 0x9E3779B9 >> 16) * n_partitions >> 16


def _get_hot_context_ids(grams: np.ndarray) -> np.ndarray:
    """Return a compact id for each n-gram's context if it contains only the most frequent words, otherwise -1."""
    bits_per_word = _HOT_BITS // max(grams.shape[1] - 1, 1)
    context_ids, all_bits = np.zeros((2, len(grams)), np.int64)
    for words in grams.T[:-1]:
        context_ids = context_ids << bits_per_word | words
        all_bits = all_bits | words
    return np.where(all_bits < 2**bits_per_word, context_ids, -1)


def _context_run_offsets(grams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of n-grams that share both a row and a context."""
    return run_offsets(hash_ngrams(grams[:, :-1]) + offsets_to_row_indices(offsets))


def _factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a dense id for each key and the index of one occurrence of each id."""
    # Sorting with the indices packed into the low bits is much faster than argsort and rarely misorders a key.
    index_mask = 2 ** len(keys).bit_length() - 1
    order = np.sort(keys & ~index_mask | np.arange(len(keys))) & index_mask
    sorted_keys = keys.take(order)
    if (sorted_keys[1:] < sorted_keys[:-1]).any():
        order = np.argsort(keys)
        sorted_keys = np.sort(keys)
    runs = run_offsets(sorted_keys)
    key_ids = np.empty_like(order)
    key_ids[order] = offsets_to_row_indices(runs)
    return key_ids, order[runs[:-1]]


def _to_single_row_list(items: pa.Array) -> pa.ListArray:
    return list_array(items, np.array([0, len(items)]))
