import math
import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.checking import assert_same_rows, sort_rows, to_sorted_rows
from tests.llm import plain
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from wardcast.llm.arrays import lengths_to_offsets
from wardcast.llm.gru import Gru, GruConfig
from wardcast.llm.lm_scoring import TrainingConfig, score_documents


def make_small_model(window: int = 4, lanes: int = 3) -> Gru:
    model = Gru(
        np.arange(1, 10) / 45,
        GruConfig(embedding=3, hidden=4, window=window, lanes=lanes),
        np.float64,
    )
    model.parameters += np.random.default_rng(1).normal(0, 0.5, len(model.parameters))
    return model


def compute_log_likelihoods(model: Gru, sequences: list[list[int]]) -> np.ndarray:
    return model.log_likelihoods(
        np.concatenate(sequences), lengths_to_offsets([len(seq) for seq in sequences])
    )


def test_gradient_matches_finite_differences():
    model = make_small_model()
    sequences = [[3, 8, 8, 1, 0], [5, 0], [2, 0]]
    targets = np.array([[3, 8, 8, 1, 0], [5, 0, 2, 0, -1]]).T
    inputs = np.array([[0, 3, 8, 8, 1], [0, 5, 0, 2, 0]]).T
    gradient, _ = model.gradient(model.parameters, inputs, targets, 0)
    baseline = compute_log_likelihoods(model, sequences).sum()
    for i, derivative in enumerate(gradient):
        model.parameters[i] += 1e-7
        assert (
            baseline - compute_log_likelihoods(model, sequences).sum()
        ) / 1e-7 == pytest.approx(derivative, abs=1e-4)
        model.parameters[i] -= 1e-7


def test_scores_are_independent_of_window_size_and_batching():
    rng = random.Random(0)
    sequences = [
        [*rng.choices(range(1, 9), k=size), 0] for size in (40, 0, 7, 23, 7, 1)
    ]
    unbatched_scores = [
        compute_log_likelihoods(make_small_model(window=100), [seq])[0]
        for seq in sequences
    ]
    assert compute_log_likelihoods(
        make_small_model(window=3, lanes=2), sequences
    ) == pytest.approx(unbatched_scores)


def test_next_token_probabilities_sum_to_one():
    model = make_small_model()
    joint_log_probs = np.concatenate(
        [compute_log_likelihoods(model, [[4, 2, token]]) for token in range(9)]
    )
    assert np.exp(
        joint_log_probs - compute_log_likelihoods(model, [[4, 2]])
    ).sum() == pytest.approx(1)


def test_base_scores_match_brute_force_when_vocabulary_exceeds_broadcast_threshold(
    spark,
):
    rows = [
        (n, generate_text(n, 5 * n).replace("k", "K", n)) for n in range(60)
    ] + make_edge_case_rows()
    docs_df = with_conflicting_columns(documents(spark, rows))
    scores = score_documents(
        docs_df, training=TrainingConfig(broadcast_words=20)
    ).toArrow()
    expected = plain.compute_unigram_scores(
        rows, lambda doc_id: doc_id is not None and zlib.crc32(b"%d" % doc_id) % 10 == 0
    )
    assert_same_rows(to_sorted_rows(scores.drop(["score"])), sort_rows(expected))
    assert all(-math.inf < score < 0 for score in scores["score"].to_pylist())


def test_model_learns_word_order_from_training_rows_only(spark):
    def make_cyclic_text(start: int, step: int) -> str:
        return " ".join(f"w{(start + step * i) % 23}" for i in range(40))

    rows = [(n, make_cyclic_text(n, 1)) for n in range(600)] + [
        (n, make_cyclic_text(n, -1)) for n in range(600, 1200)
    ]
    training_config = TrainingConfig(GruConfig(window=8, lanes=8))
    scored_rows = score_documents(
        documents(spark, rows), col("doc_id") >= 590, training_config
    ).collect()
    assert all(
        row.score > row.base_score / 4 for row in scored_rows if 590 <= row.doc_id < 600
    )
    assert all(row.score < row.base_score for row in scored_rows if row.doc_id >= 600)


def test_both_scores_are_zero_without_training_rows(spark):
    scored_df = score_documents(documents(spark, [(1, "some words")]), lit(True))
    assert to_sorted_rows(scored_df) == [(1, True, 3, 0, 0, 0.0, 0.0)]
