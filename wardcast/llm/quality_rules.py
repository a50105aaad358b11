"""Document quality filtering based on heuristics and on perplexity under an n-gram model of the corpus."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, percentile, when

from wardcast.llm.arrays import (
    SortedHashes,
    ranges_to_mask,
    find_marked_runs,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    count_values,
)
from wardcast.llm.cross_scoring import cross_score_texts
from wardcast.llm.documents import digest, select_texts
from wardcast.llm.execution import (
    Workspace,
    materialize_for_application,
    look_up,
    map_texts,
    share,
)
from wardcast.llm.kneser_ney import TEXT_WEIGHTS_SCHEMA, KneserNey, train_kneser_ney
from wardcast.llm.words import (
    NON_WHITESPACE_MASK,
    TokenizedTexts,
    hash_ranges,
    hash_windows,
)

_SYMBOL_MASK = bytes(byte in b"#*$%&|<>" for byte in range(256))
_NON_NEWLINE_MASK = bytes(byte != ord("\n") for byte in range(256))
# Bytes that start a word character: everything except whitespace and UTF-8 continuation bytes.
_WORD_CHAR_MASK = bytes(
    NON_WHITESPACE_MASK[byte] and byte & 0xC0 != 0x80 for byte in range(256)
)

_METRICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter.

    A document needs at least ``min_words`` words, with at most ``max_repeat_percent`` of them in repeated n-grams of
    ``repeat_window`` words. Its log10 perplexity must also be within its language's bounds. These are the quartiles of
    the language's documents that pass the first two rules, extended by ``widths_below`` and ``widths_above`` times the
    interquartile range (IQR), and by at least ``min_margin``. Text above the upper bound is noise, and text below the
    lower bound is boilerplate. The lower margin is wider because good prose that quotes a common passage also has
    lower perplexity.
    """

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    widths_below: float = 6.0
    widths_above: float = 2.5
    min_margin: float = 0.3


def apply_quality_rules(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    model: KneserNey | None = None,
) -> DataFrame:
    """Compute quality metrics and evaluate the rules for each row of ``doc_id``, ``text`` and ``lang``.

    Without a ``model``, texts are split into two folds by hash, and each fold is scored by the full model trained on
    the other. Every text is used for training and is scored, but never by a model trained on it or an exact duplicate.

    Words are split on ASCII whitespace. Returns ``doc_id``, ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols`` (occurrences of ``#*$%&|<>``), ``n_dup_lines`` (non-blank lines that duplicate an earlier line),
    ``n_repeat_words``, ``base_failed`` (too short or repetitive), ``kept``, ``lang``, ``perplexity``, and the
    inclusive bounds ``min_perplexity`` and ``max_perplexity``.

    Null or empty text has no words and fails. A null language forms its own group, and a language whose documents all
    fail has no bounds. Duplicate rows each contribute to the model and the bounds, and get identical results.
    """
    texts_df = select_texts(docs, col("lang").cast("string").alias("lang"))
    metrics_df = _compute_document_metrics(texts_df, rules, model)
    n_words = col("n_words")
    log_perplexity = col("log_perplexity")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    language_key = coalesce(digest("lang"), lit(b""))
    metrics_df = metrics_df.withColumns(
        {"base_failed": base_failed, "language": language_key}
    )

    return look_up(
        metrics_df,
        materialize_for_application(_compute_perplexity_bounds(metrics_df, rules)),
        ["language"],
        "n_documents",
    ).select(
        "doc_id",
        *(field.split()[0] for field in _METRICS_SCHEMA.split(",")),
        "base_failed",
        (~col("base_failed") & log_perplexity.between(col("low"), col("high"))).alias(
            "kept"
        ),
        "lang",
        F.pow(10, log_perplexity).alias("perplexity"),
        F.pow(10, "low").alias("min_perplexity"),
        F.pow(10, "high").alias("max_perplexity"),
    )


def count_repeated_words(
    words: TokenizedTexts, hashes: np.ndarray, window: int
) -> np.ndarray:
    """Count the words in each text covered by an n-gram of ``window`` words that repeats within that text."""
    starts = words.window_starts(window)
    keys = hash_windows(hashes, window)[starts] + mix64(
        offsets_to_row_indices(words.offsets)[starts]
    )
    unique_keys, counts = count_values(keys)
    starts = starts[SortedHashes(unique_keys[counts > 1]).find(keys) >= 0]
    return row_sums(ranges_to_mask(starts, starts + window, len(words)), words.offsets)


def _compute_document_metrics(
    texts_df: DataFrame, rules: QualityRules, model: KneserNey | None
) -> DataFrame:
    """Return a materialized DataFrame of each row's ``doc_id``, ``lang``, metrics and ``log_perplexity``."""
    passthrough_cols = ["doc_id", "lang"]

    def compute_metrics(batch: pa.RecordBatch) -> list:
        return _compute_text_metrics(TokenizedTexts(batch["text"]), rules.repeat_window)

    if model is None:
        return cross_score_texts(
            texts_df, compute_metrics, _METRICS_SCHEMA, passthrough_cols
        )
    shared_model = share(texts_df.sparkSession, model.common)

    def compute_metrics_and_weights(batch: pa.RecordBatch) -> list:
        return [*compute_metrics(batch), *shared_model.value.weigh_texts(batch["text"])]

    weights_df = map_texts(
        texts_df.select(*passthrough_cols, "text"),
        compute_metrics_and_weights,
        f"{_METRICS_SCHEMA}, {TEXT_WEIGHTS_SCHEMA}",
        passthrough_cols,
    )
    with Workspace(texts_df.sparkSession, "perplexity") as workspace:
        return materialize_for_application(
            model.with_log_perplexity(weights_df, workspace)
        )


def _compute_perplexity_bounds(metrics_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute each language's log perplexity bounds from an unsampled histogram with a bin width of 0.001."""
    perplexity_bin = when(~col("base_failed"), F.round("log_perplexity", 3)).alias(
        "step"
    )
    by_language = (
        metrics_df.groupBy("language", perplexity_bin).count().groupBy("language")
    )
    quartiles = percentile("step", [0.25, 0.75], col("count"))
    q1 = col("quartiles")[0]
    q3 = col("quartiles")[1]
    iqr_factors = rules.widths_below, rules.widths_above
    lower_margin, upper_margin = (
        greatest(factor * (q3 - q1), lit(rules.min_margin)) for factor in iqr_factors
    )
    return by_language.agg(
        quartiles.alias("quartiles"), F.sum("count").alias("n_documents")
    ).select(
        "language",
        "n_documents",
        (q1 - lower_margin).alias("low"),
        (q3 + upper_margin).alias("high"),
    )


def _compute_text_metrics(
    words: TokenizedTexts, repeat_window: int
) -> list[np.ndarray]:
    starts, ends = find_marked_runs(
        words.bytes_in(_NON_NEWLINE_MASK), words.byte_offsets
    )
    has_words = np.searchsorted(words.starts, ends) > np.searchsorted(
        words.starts, starts
    )
    starts, ends = starts[has_words], ends[has_words]
    row_indices = np.searchsorted(words.byte_offsets, starts, "right") - 1
    is_duplicate = np.ones(len(starts), bool)
    is_duplicate[
        np.unique(
            hash_ranges(words.data, starts, ends) + mix64(row_indices),
            return_index=True,
        )[1]
    ] = False
    return [
        words.counts,
        row_sums(words.bytes_in(_WORD_CHAR_MASK), words.byte_offsets),
        row_sums(words.bytes_in(_SYMBOL_MASK), words.byte_offsets),
        row_sums(
            is_duplicate,
            lengths_to_offsets(np.bincount(row_indices, minlength=len(words.counts))),
        ),
        count_repeated_words(words, words.hashes(), repeat_window),
    ]
