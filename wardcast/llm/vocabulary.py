"""Language model vocabulary: count tokens across a corpus and assign ids to the most frequent."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, lit, pmod, when

from wardcast.llm.arrays import SortedHashes, mix64, count_values
from wardcast.llm.execution import batch_by_size, slices
from wardcast.llm.words import TokenizedTexts

END = 0
N_SUFFIX_BUCKETS = 256

_COUNT_BATCH_BYTES = 16 * 2**20


def compute_token_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a ragged array of 64-bit word keys, with A-Z lowercased and ``END`` appended to each text.

    A key modulo ``N_SUFFIX_BUCKETS`` depends only on the word's last two bytes.
    """
    words = TokenizedTexts(texts, lower=True)
    data = np.frombuffer(words.data, np.uint8)
    suffix_hashes = mix64(
        data[words.ends - 1]
        + 256 * data[np.maximum(words.ends - 2, words.starts)].astype(np.int64)
    )
    keys = (
        words.hashes() & ~np.uint64(N_SUFFIX_BUCKETS - 1)
        | suffix_hashes & N_SUFFIX_BUCKETS - 1
    ).view(np.int64)
    return np.insert(keys, words.offsets[1:], END), words.offsets + np.arange(
        len(words.offsets)
    )


def count_tokens(docs: DataFrame) -> DataFrame:
    """Return each token's ``key``, total count ``n``, and count ``n_train`` in texts that are not ``held_out``."""

    def tokenize_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        keys, offsets = compute_token_keys(batch["text"])
        return (
            keys,
            keys[
                np.repeat(
                    batch["held_out"].to_numpy(zero_copy_only=False), np.diff(offsets)
                )
            ],
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for parts in batch_by_size(
            map(tokenize_batch, slices(batches)),
            _COUNT_BATCH_BYTES,
            lambda part: part[0].nbytes,
        ):
            (keys, n), (held_out_keys, n_held_out) = (
                count_values(np.concatenate(arrays)) for arrays in zip(*parts)
            )
            n_train = n.copy()
            n_train[np.searchsorted(keys, held_out_keys)] -= n_held_out
            yield pa.record_batch({"key": keys, "n": n, "n_train": n_train})

    partial_counts = docs.select("text", "held_out").mapInArrow(
        count_partition, "key long, n long, n_train long"
    )
    return partial_counts.groupBy("key").agg(
        F.sum("n").alias("n"), F.sum("n_train").alias("n_train")
    )


class Vocabulary:
    """Maps each token to one of ``size`` ids: a dedicated id if it is frequent, otherwise its suffix bucket's id.

    Id 0 is ``END``, the next ``N_SUFFIX_BUCKETS`` are suffix buckets, and frequent words follow by descending count.
    """

    def __init__(self, counts: DataFrame, max_size: int):
        train_counts = counts.filter((col("n_train") > 0) & (col("key") != END)).select(
            "key", "n_train"
        )
        frequent = (
            train_counts.orderBy(desc("n_train"), "key")
            .limit(max_size - N_SUFFIX_BUCKETS - 1)
            .toArrow()
        )
        keys, n_train = (column.to_numpy() for column in frequent.columns)
        self._frequent = SortedHashes(keys)
        self.size = 1 + N_SUFFIX_BUCKETS + len(keys)

        # Total and distinct training token counts per id.
        self.n_tokens, self.n_types = np.zeros(self.size, np.int64), np.zeros(
            self.size, np.int64
        )
        bucket = when(col("key") == END, 0).otherwise(
            1 + pmod("key", lit(N_SUFFIX_BUCKETS))
        )
        for bucket_id, *sums in (
            counts.groupBy(bucket)
            .agg(F.sum("n_train"), count_if(col("n_train") > 0))
            .collect()
        ):
            self.n_tokens[bucket_id], self.n_types[bucket_id] = sums
        for totals, frequent_counts in ((self.n_tokens, n_train), (self.n_types, 1)):
            np.subtract.at(totals, 1 + keys % N_SUFFIX_BUCKETS, frequent_counts)
            totals[1 + N_SUFFIX_BUCKETS :] = frequent_counts

    def ids(self, keys: np.ndarray) -> np.ndarray:
        indices = self._frequent.find(keys)
        return np.where(
            indices < 0, keys & N_SUFFIX_BUCKETS - 1, N_SUFFIX_BUCKETS + indices
        ) + (keys != END)
