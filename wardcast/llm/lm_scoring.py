"""Document scoring with a recurrent language model trained on the same corpus."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    crc32,
    desc,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    pmod,
    xxhash64,
    zeroifnull,
)

from wardcast.llm.arrays import SortedHashes, list_array, lengths_to_offsets, row_sums
from wardcast.llm.documents import select_texts
from wardcast.llm.execution import (
    Workspace,
    batch_by_size,
    materialize_for_application,
    share,
    slices,
)
from wardcast.llm.gru import Gru, GruConfig
from wardcast.llm.vocabulary import Vocabulary, count_tokens, compute_token_keys
from wardcast.operators.skew import get_shuffle_parallelism

SMOOTHING = 0.1

_SCORE_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, base double, rare array<long>, gain double"

# Tokens per model batch. Larger batches keep the model's parallel lanes better utilized when one text is very long.
_TOKEN_BATCH_SIZE = 4_000_000


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings for the language model.

    Training documents are split into one round per learning rate in ``rates``, each twice the size of the
    previous one. In each round, every task trains a model replica on its partition and the parameters are then
    averaged, so training takes a single epoch. The model has ``vocabulary_size`` token IDs. Counts for the
    ``broadcast_words`` most frequent words are broadcast; the rest are looked up with a join.
    """

    shape: GruConfig = GruConfig()
    vocabulary_size: int = 48 * 48
    rates: tuple[float, ...] = (0.03, 0.02, 0.01)
    broadcast_words: int = 500_000


def default_holdout_condition() -> Column:
    """Return a condition that is true when the CRC-32 of ``doc_id``, as a decimal string, is divisible by 10."""
    return crc32(col("doc_id").cast("string")) % 10 == 0


def score_documents(
    docs: DataFrame,
    held_out: Column | None = None,
    training: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Train on the documents that are not ``held_out`` (default: ``default_holdout_condition``), then score every one.

    Texts are split on ASCII whitespace, ASCII-lowercased and terminated with an end token. For each row, returns
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (seen in training), ``train_tokens``, and the text's log10
    probability under two models: ``base_score`` from a unigram model with additive ``SMOOTHING``, and ``score``
    from the recurrent model. The latter predicts token IDs; rare words that share an ID split its probability in
    proportion to their smoothed counts.

    A null or empty text contains only the end token. Rows where ``held_out`` is null (e.g. for a null ID) are used
    for training. Duplicate rows are counted and scored individually. With no training rows, both scores are 0.
    ``score`` varies slightly with the input partitioning.
    """
    spark = docs.sparkSession
    held_out = coalesce(
        default_holdout_condition() if held_out is None else held_out, lit(False)
    )
    texts = select_texts(docs, held_out.alias("held_out"))
    with Workspace(spark, "language-model") as workspace:
        token_counts = workspace.materialize(count_tokens(texts))
        vocabulary = Vocabulary(token_counts, training.vocabulary_size)
        n_train = int(vocabulary.n_tokens.sum())
        smoothed_total = n_train + SMOOTHING * (int(vocabulary.n_types.sum()) + 1)
        unigram_probs = (
            vocabulary.n_tokens + SMOOTHING * np.maximum(vocabulary.n_types, 1)
        ) / smoothed_total

        model = Gru(unigram_probs / unigram_probs.sum(), training.shape)
        assigned_round = floor(
            log2(
                pmod(xxhash64("rank", "text_hash"), lit(2 ** len(training.rates) - 1))
                + 1.5
            )
        )
        for round_index, learning_rate in enumerate(training.rates):
            _train_round(
                model,
                texts.filter(~col("held_out") & (assigned_round == round_index)),
                vocabulary,
                learning_rate,
            )

        # Prefilter by frequency so the number of words to sort is bounded regardless of corpus size.
        common_words = token_counts.filter(
            col("n") > n_train / (100 * training.broadcast_words)
        )
        common_words = (
            common_words.orderBy(desc("n"), "key")
            .limit(training.broadcast_words)
            .toArrow()
        )
        scorer = _Scorer(
            model, vocabulary, np.log10(unigram_probs), common_words, smoothed_total
        )
        scored = workspace.materialize(
            _score_rows(texts, scorer).withColumn("row", monotonically_increasing_id())
        )

        # No rare word accounts for a significant share of the tokens, so this join has no hot keys.
        rare_scores = (
            scored.select("row", explode("rare").alias("key"))
            .join(token_counts, "key")
            .groupBy("row")
        )
        rare_scores = rare_scores.agg(
            count_if(col("n_train") > 0).alias("rare_known"),
            F.sum(log10((col("n_train") + SMOOTHING) / smoothed_total)).alias(
                "rare_base"
            ),
        )
        base_score = col("base") + zeroifnull("rare_base")
        return materialize_for_application(
            scored.join(rare_scores, "row", "left").select(
                "doc_id",
                "held_out",
                "n_tokens",
                (col("n_known") + zeroifnull("rare_known")).alias("n_known"),
                lit(n_train).cast("long").alias("train_tokens"),
                base_score.alias("base_score"),
                (base_score + col("gain") if n_train else base_score).alias("score"),
            )
        )


def _train_round(
    model: Gru, texts: DataFrame, vocabulary: Vocabulary, learning_rate: float
) -> None:
    """Train one replica per partition and update the model in place with their token-weighted parameter average."""
    spark = texts.sparkSession
    broadcast_state = share(spark, (model, vocabulary))
    shard_offsets = np.linspace(
        0, len(model.parameters), min(4 * get_shuffle_parallelism(spark), 1024) + 1
    ).astype(np.int64)

    def train_replica(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        initial_model, task_vocabulary = broadcast_state.value
        token_ids = (
            task_vocabulary.ids(compute_token_keys(batch["text"])[0]).astype(np.int32)
            for batch in slices(batches)
        )
        parameters, n_tokens = initial_model.trained(
            map(np.concatenate, batch_by_size(token_ids, _TOKEN_BATCH_SIZE, len)),
            learning_rate,
        )
        if n_tokens:
            shard_ids = np.arange(len(shard_offsets) - 1)
            values = list_array(parameters, shard_offsets)
            yield pa.record_batch(
                {
                    "piece": shard_ids,
                    "weight": np.full(len(shard_ids), n_tokens),
                    "values": values,
                }
            )

    replica_shards = texts.select("text").mapInArrow(
        train_replica, "piece long, weight long, values array<float>"
    )
    averaged = (
        replica_shards.groupBy("piece")
        .applyInArrow(_average_parameters, "piece long, values array<float>")
        .toArrow()
    )
    broadcast_state.destroy()
    if averaged.num_rows:
        model.parameters = (
            averaged.sort_by("piece")["values"].combine_chunks().flatten().to_numpy()
        )


def _average_parameters(copies: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    weighted_sums, total_weight, shard_id = 0, 0, None
    for batch in copies:
        weights = batch["weight"].to_numpy()
        shard_id = batch["piece"][:1]
        weighted_sums = weighted_sums + weights @ batch[
            "values"
        ].flatten().to_numpy().reshape(len(weights), -1)
        total_weight += weights.sum()
    yield pa.record_batch(
        {
            "piece": shard_id,
            "values": pa.array([weighted_sums / total_weight], pa.list_(pa.float32())),
        }
    )


class _Scorer:
    """Scores texts using the trained model, log10 unigram probabilities per token ID, and frequent word counts."""

    def __init__(
        self,
        model: Gru,
        vocabulary: Vocabulary,
        id_scores: np.ndarray,
        common_words: pa.Table,
        total: float,
    ):
        self._model = model
        self._vocabulary = vocabulary
        self._id_scores = id_scores
        self._common = SortedHashes(common_words["key"].to_numpy())
        counts = common_words["n_train"].to_numpy()
        self._known = np.append(counts > 0, False)
        self._word_scores = np.append(np.log10((counts + SMOOTHING) / total), 0)

    def score(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each text's ``base`` score, excluding ``rare`` words, and the model's ``gain`` over the unigram baseline."""
        for chunks in batch_by_size(
            map(self._count, slices(batches)),
            _TOKEN_BATCH_SIZE,
            lambda chunk: len(chunk[0]),
        ):
            token_ids = np.concatenate([chunk[0] for chunk in chunks])
            stats = pa.concat_batches([chunk[1] for chunk in chunks])
            scores = self._model.log_likelihoods(
                token_ids, lengths_to_offsets(stats["n_tokens"])
            ) / math.log(10)
            gains = scores - stats["of_ids"].to_numpy()
            yield stats.drop_columns("of_ids").append_column("gain", pa.array(gains))

    def _count(self, batch: pa.RecordBatch) -> tuple[np.ndarray, pa.RecordBatch]:
        keys, offsets = compute_token_keys(batch["text"])
        token_ids = self._vocabulary.ids(keys)
        word_indices = self._common.find(keys)
        stats = {
            # These columns share memory with the texts, so copy them to let that memory be freed.
            **{
                name: pa.concat_arrays([batch[name]]) for name in ("doc_id", "held_out")
            },
            "n_tokens": np.diff(offsets),
            "n_known": row_sums(self._known[word_indices], offsets),
            "base": row_sums(self._word_scores[word_indices], offsets),
            "rare": list_array(
                keys[word_indices < 0],
                lengths_to_offsets(row_sums(word_indices < 0, offsets)),
            ),
            "of_ids": row_sums(self._id_scores[token_ids], offsets),
        }
        return token_ids.astype(np.int32), pa.record_batch(stats)


def _score_rows(texts: DataFrame, scorer: _Scorer) -> DataFrame:
    broadcast_scorer = share(texts.sparkSession, scorer)
    return texts.select("doc_id", "held_out", "text").mapInArrow(
        lambda batches: broadcast_scorer.value.score(batches), _SCORE_SCHEMA
    )
