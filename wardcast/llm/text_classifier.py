"""Text-based classification of whether a document is suitable for training.

Each of the two defects, low quality and toxicity, has its own logistic regression. The features are text shape
statistics and term weights, which measure how strongly a term is associated with the defect in labelled documents.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    lit,
    pmod,
    xxhash64,
    zeroifnull,
)

from wardcast.llm.arrays import (
    list_array,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    run_offsets,
    count_values,
)
from wardcast.llm.documents import select_texts
from wardcast.llm.execution import Workspace, map_texts, share, slices
from wardcast.llm.quality_rules import count_repeated_words
from wardcast.llm.words import ALPHANUMERIC_MASK, TokenizedTexts, hash_ranges

DEFECT_LABELS = ("low_quality", "toxic")

_TERM_HASH_BITS = 18
_STEM_BYTES = 6
_N_FOLDS = 4
_N_TOP_TERMS = 4
# Pseudo-count of average documents used to smooth each term's defect rate toward the overall rate.
_SMOOTHING_DOCUMENTS = 10

# Byte classes whose fractions of a text are features: uppercase letters, digits, punctuation and other ASCII symbols.
_BYTE_CLASS_MASKS = [
    bytes(byte in byte_class for byte in range(256))
    for byte_class in (
        b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
        b"0123456789",
        b".,;:?'\"()-",
        b"!#$%&*+/<=>@[\\]^_`{|}~",
    )
]
_N_FEATURES = 5 + len(_BYTE_CLASS_MASKS) + _N_TOP_TERMS + 1


class _TermWeights:
    """The log odds ratio of each defect for each hashed term, relative to the base rate.

    ``counts`` holds the labelled and defective document counts per defect, fold and term. Labelled texts use
    out-of-fold weights to avoid target leakage: as with unseen texts, their weights come from other documents.
    """

    def __init__(self, counts: np.ndarray, rates: np.ndarray):
        totals = counts.sum(axis=2, keepdims=True)
        rates = rates[:, None, None]
        labelled, defective = np.concatenate(
            [totals - counts, totals], axis=2
        ).swapaxes(0, 1)
        odds = (defective + _SMOOTHING_DOCUMENTS * rates) / (
            labelled - defective + _SMOOTHING_DOCUMENTS * (1 - rates)
        )
        self._weights = np.log(odds * (1 - rates) / rates)

    def features(
        self, texts: pa.Array, folds: np.ndarray | None = None
    ) -> list[np.ndarray]:
        """Return one feature matrix per defect, with one row per text."""
        shape_features, (row_indices, terms) = _extract_shape_features(
            TokenizedTexts(texts)
        ), _extract_distinct_terms(texts)
        weights = (
            w[_N_FOLDS][terms] if folds is None else w[folds[row_indices], terms]
            for w in self._weights
        )
        return [
            np.column_stack(
                [*shape_features, _extract_term_features(row_indices, w, len(texts))]
            )
            for w in weights
        ]


class _LogisticRegression:
    """Ridge logistic regression fitted by Newton's method. Features are piecewise linear with quartile knots."""

    def __init__(self, features: np.ndarray, labels: np.ndarray):
        features, labels = features[~np.isnan(labels)], labels[~np.isnan(labels)]
        self._weights = None
        if not labels.any():
            return
        self._knots = np.quantile(features, [0.25, 0.5, 0.75], axis=0)
        self._scale = features.std(axis=0) + 1e-3
        design = self._design(features)
        self._weights = np.zeros(design.shape[1])
        ridge = np.diag([0.01] + [1.0] * (design.shape[1] - 1))

        def loss(weights: np.ndarray) -> float:
            logits = design @ weights
            return (
                np.logaddexp(0, logits) - labels * logits
            ).sum() + weights @ ridge @ weights / 2

        for _ in range(50):
            probabilities = _sigmoid(design @ self._weights)
            hessian = (
                design.T * (probabilities * (1 - probabilities))
            ) @ design + ridge
            step = np.linalg.solve(
                hessian, design.T @ (probabilities - labels) + ridge @ self._weights
            )
            while np.abs(step).max() > 1e-6 and loss(self._weights - step) > loss(
                self._weights
            ):
                step /= 2
            self._weights -= step
            if np.abs(step).max() <= 1e-6:
                break

    def predict(self, features: np.ndarray) -> np.ndarray:
        return (
            np.zeros(len(features))
            if self._weights is None
            else _sigmoid(self._design(features) @ self._weights)
        )

    def _design(self, features: np.ndarray) -> np.ndarray:
        low, middle, high = ((features - knot) / self._scale for knot in self._knots)
        return np.column_stack(
            [np.ones(len(features)), np.minimum(low, 0), middle, np.maximum(high, 0)]
        )


class TextClassifier:
    """One logistic regression per defect, each fitted on a feature matrix and its labels."""

    def __init__(
        self,
        term_weights: _TermWeights,
        tables: list[np.ndarray],
        labels: list[np.ndarray],
    ):
        self._terms = term_weights
        self._regressions = list(map(_LogisticRegression, tables, labels))
        # The prior fraction of defect-free documents implied by the predicted probabilities.
        self.prior = float(np.prod(1 - self._predict(tables), axis=0).sum() + 1) / (
            len(tables[0]) + 2
        )

    def fault_probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of each of ``DEFECT_LABELS`` (rows) for each text (columns)."""
        return self._predict(self._terms.features(texts))

    def _predict(self, tables: list[np.ndarray]) -> np.ndarray:
        return np.stack(
            [
                regression.predict(table)
                for regression, table in zip(self._regressions, tables)
            ]
        )


def fit_classifier(
    docs: DataFrame, labels: DataFrame, max_labels: int = 40_000
) -> TextClassifier:
    """Fit a classifier on up to ``max_labels`` labelled documents, sampled by smallest id hash.

    ``labels`` has ``doc_id`` plus ``quality`` and ``toxic``, each 0, 1 or null for unknown. Multiple labels for an
    id are averaged, and labels with no matching document are ignored. A defect with no examples is never predicted.
    """
    label_aggs = (
        1 - avg(col("quality").cast("double")),
        avg(col("toxic").cast("double")),
    )
    labels = (
        labels.groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg(*label_aggs)
        .toDF("doc_id", *DEFECT_LABELS)
    )
    matched_labels = labels.join(
        select_texts(docs).select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sample = (
        matched_labels.dropna("all", subset=DEFECT_LABELS)
        .orderBy(xxhash64("doc_id"))
        .limit(max_labels)
    )
    examples = (
        select_texts(docs)
        .join(broadcast(sample), "doc_id")
        .groupBy("doc_id", *DEFECT_LABELS)
    )

    with Workspace(docs.sparkSession, "labelled") as workspace:
        examples = workspace.materialize(examples.agg(F.max("text").alias("text")))
        examples = examples.withColumn("fold", pmod(F.hash("doc_id"), lit(_N_FOLDS)))
        term_weights = _count_terms(examples)
        shared_weights = share(docs.sparkSession, term_weights)

        def extract_features(batch: pa.RecordBatch) -> list[pa.Array]:
            tables = shared_weights.value.features(
                batch["text"], batch["fold"].to_numpy()
            )
            return [
                list_array(table.ravel(), _N_FEATURES * np.arange(batch.num_rows + 1))
                for table in tables
            ]

        schema = ", ".join(
            f"{defect}_features array<double>" for defect in DEFECT_LABELS
        )
        features = (
            map_texts(examples, extract_features, schema, ["doc_id", *DEFECT_LABELS])
            .toArrow()
            .sort_by("doc_id")
        )
    tables = [
        features[f"{defect}_features"].combine_chunks().flatten().to_numpy()
        for defect in DEFECT_LABELS
    ]
    return TextClassifier(
        term_weights,
        [table.reshape(-1, _N_FEATURES) for table in tables],
        _extract_labels(features),
    )


def _count_terms(examples: DataFrame) -> _TermWeights:
    count_cols = [
        f"{prefix}_{defect}"
        for defect in DEFECT_LABELS
        for prefix in ("labelled", "faulty")
    ]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(DEFECT_LABELS), 2, _N_FOLDS << _TERM_HASH_BITS))
        for batch in slices(batches):
            row_indices, terms = _extract_distinct_terms(batch["text"])
            terms += batch["fold"].to_numpy()[row_indices] << _TERM_HASH_BITS
            for (labelled, defective), labels in zip(sums, _extract_labels(batch)):
                np.add.at(labelled, terms, 1.0 - np.isnan(labels)[row_indices])
                np.add.at(defective, terms, np.nan_to_num(labels)[row_indices])
        seen = np.flatnonzero(sums.any(axis=(0, 1)))
        yield pa.record_batch(
            [seen, *sums.reshape(len(count_cols), -1)[:, seen].copy()],
            names=["term", *count_cols],
        )

    partial_counts = examples.mapInArrow(
        count_partition,
        ", ".join(["term long", *(f"{name} double" for name in count_cols)]),
    )
    terms, *sums = (
        column.to_numpy()
        for column in partial_counts.groupBy("term").sum(*count_cols).toArrow().columns
    )
    counts = np.zeros((len(count_cols), _N_FOLDS << _TERM_HASH_BITS), np.float32)
    counts[:, terms] = sums
    rates = examples.agg(
        *((zeroifnull(F.sum(name)) + 1) / (count(name) + 2) for name in DEFECT_LABELS)
    ).first()
    return _TermWeights(
        counts.reshape(len(DEFECT_LABELS), 2, _N_FOLDS, -1), np.array(rates, np.float32)
    )


def _extract_distinct_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row index, term hash) pairs. A term is a word or the stem of a longer word."""
    words = TokenizedTexts(texts, ALPHANUMERIC_MASK, lower=True)
    row_indices = offsets_to_row_indices(words.offsets)
    long_words = np.flatnonzero(words.ends - words.starts > _STEM_BYTES)
    stems = hash_ranges(
        words.data, words.starts[long_words], words.starts[long_words] + _STEM_BYTES
    )
    terms = (np.concatenate([words.hashes(), stems]) >> 64 - _TERM_HASH_BITS).view(
        np.int64
    )
    pairs = count_values(
        np.concatenate([row_indices, row_indices[long_words]]) << _TERM_HASH_BITS
        | terms
    )[0]
    return pairs >> _TERM_HASH_BITS, pairs & 2**_TERM_HASH_BITS - 1


def _extract_term_features(
    row_indices: np.ndarray, weights: np.ndarray, n_texts: int
) -> np.ndarray:
    """Return each text's top term weights, floored at 1, and the smoothed mean of all its term weights."""
    features = np.ones((n_texts, _N_TOP_TERMS + 1))
    top_terms = np.flatnonzero(weights > 1)
    top_terms = top_terms[np.lexsort((-weights[top_terms], row_indices[top_terms]))]
    ranks = concat_ranges(0, np.diff(run_offsets(row_indices[top_terms])))
    top_terms = top_terms[ranks < _N_TOP_TERMS]
    ranks = ranks[ranks < _N_TOP_TERMS]
    features[row_indices[top_terms], ranks] = weights[top_terms]
    offsets = np.searchsorted(row_indices, np.arange(n_texts + 1))
    features[:, -1] = row_sums(weights, offsets) / (
        np.diff(offsets) + _SMOOTHING_DOCUMENTS
    )
    return features


def _extract_shape_features(words: TokenizedTexts) -> list[np.ndarray]:
    """Return features for text length, mean word length, and the fractions of short words, repeats and byte classes."""
    # Pad the denominators by a few words so that very short texts do not get extreme fractions.
    n_words = words.counts + 3
    n_bytes = np.diff(words.byte_offsets) + 20
    lengths = words.ends - words.starts
    hashes = words.hashes()
    bigram_starts = words.window_starts(2)
    is_adjacent_repeat = np.zeros(len(words), bool)
    is_adjacent_repeat[bigram_starts] = (
        hashes[bigram_starts] == hashes[bigram_starts + 1]
    )
    return [
        np.log(n_words),
        np.log1p(row_sums(lengths, words.offsets) / np.maximum(words.counts, 1)),
        row_sums(lengths <= 3, words.offsets) / n_words,
        row_sums(is_adjacent_repeat, words.offsets) / n_words,
        count_repeated_words(words, hashes, 3) / n_words,
        *(
            row_sums(words.bytes_in(mask), words.byte_offsets) / n_bytes
            for mask in _BYTE_CLASS_MASKS
        ),
    ]


def _extract_labels(rows: pa.RecordBatch | pa.Table) -> list[np.ndarray]:
    return [rows[defect].fill_null(np.nan).to_numpy() for defect in DEFECT_LABELS]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
