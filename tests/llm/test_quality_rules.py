import random
from collections import Counter, defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from tests.checking import (
    sort_rows,
    to_sorted_rows,
    count_shuffled_rows,
    collect_stage_metrics,
)
from tests.llm import plain
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    table,
    with_conflicting_columns,
)
from wardcast.llm.arrays import lengths_to_offsets, concat_ranges, row_sums
from wardcast.llm.cross_scoring import _factorize_keys
from wardcast.llm.execution import slices
from wardcast.llm.kneser_ney import (
    WEIGHT_SCALE,
    KneserNey,
    NgramShape,
    train_kneser_ney,
    estimate_discounts,
    compute_word_keys,
)
from wardcast.llm.quality_rules import apply_quality_rules


def generate_zipf_text(
    seed: int, n_words: int, prefix: str = "w", n_types: int = 400
) -> str:
    ranks = random.Random(seed).choices(
        range(n_types), [1 / (rank + 1) for rank in range(n_types)], k=n_words
    )
    return " ".join(f"{prefix}{rank}" for rank in ranks)


def build_reference_model(
    sequences: list[list[int]], vocab_size: int, min_count: int = 1
):
    counts = {
        3: Counter(
            ngram for seq in sequences for ngram in plain.windows([0, 0, *seq], 3)
        )
    }
    for order in (2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])
    discounts = {
        order: [0, *estimate_discounts(Counter(order_counts.values()))]
        for order, order_counts in counts.items()
    }
    counts_by_context = defaultdict(list)
    for ngram, count in (counts[1] + counts[2] + counts[3]).items():
        counts_by_context[ngram[:-1]].append(count)

    def compute_probability(ngram: tuple) -> float:
        if not ngram:
            return 1 / vocab_size
        backoff_prob = compute_probability(ngram[1:])
        order_discounts = discounts[len(ngram)]
        count = counts[len(ngram)][ngram]
        if not (context_counts := counts_by_context[ngram[:-1]]):
            return backoff_prob
        cutoff = min_count if len(ngram) > 1 else 1
        backoff_mass = sum(
            order_discounts[min(c, 3)] if c >= cutoff else c for c in context_counts
        )
        return (
            (count - order_discounts[min(count, 3)] if count >= cutoff else 0)
            + backoff_mass * backoff_prob
        ) / sum(context_counts)

    return compute_probability


def compute_token_probabilities(
    model: KneserNey, word_keys: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return each token's conditional probability, computed as P(prefix + token) / P(prefix)."""
    rare_weights = dict(model.weights.select("key", "weight").collect())
    scaled_log_probs = []
    for seq in np.split(word_keys, offsets[1:-1]):
        lengths = np.arange(1, len(seq) + 1)
        weights, rare_keys = model.common.weigh(
            seq[concat_ranges(0, lengths)], lengths_to_offsets(lengths)
        )
        rare_sums = [
            sum(rare_weights.get(key, 0) for key in keys)
            for keys in rare_keys.to_pylist()
        ]
        scaled_log_probs.append(
            np.diff(
                row_sums(weights, lengths_to_offsets(lengths)) + rare_sums, prepend=0
            )
        )
    return 10 ** (np.concatenate(scaled_log_probs) / WEIGHT_SCALE)


def compute_perplexities(spark, texts: list[str], model: KneserNey) -> list[float]:
    scored_df = apply_quality_rules(
        documents(spark, list(enumerate(texts))), model=model
    )
    return [row.perplexity for row in sorted(scored_df.collect())]


def test_discounts_are_estimated_from_counts_of_counts():
    assert estimate_discounts({1: 100, 2: 50, 3: 20, 4: 10, 9: 1}) == pytest.approx(
        [0.5, 1.4, 2.0]
    )
    assert estimate_discounts({1: 7}) == pytest.approx([0.5, 1, 1.5])


def test_unpruned_model_matches_reference(spark):
    texts = [generate_zipf_text(seed, 3 * seed) for seed in range(50)]
    model = train_kneser_ney(
        documents(spark, list(enumerate(texts))), NgramShape(min_count=1)
    )
    word_keys, offsets = compute_word_keys(
        pa.array([*texts, generate_zipf_text(99, 200) + " unseen"])
    )
    sequences = [seq.tolist() for seq in np.split(word_keys, offsets[1:-1])]
    reference_model = build_reference_model(
        sequences[:-1], len(set(word_keys[: offsets[-2]])) + 1
    )
    expected = [
        reference_model(ngram)
        for seq in sequences
        for ngram in plain.windows([0, 0, *seq], 3)
    ]
    assert compute_token_probabilities(model, word_keys, offsets) == pytest.approx(
        expected, rel=1e-5
    )


def test_pruned_model_probabilities_sum_to_one(spark):
    texts = [generate_zipf_text(n, 200) for n in range(30)]
    model = train_kneser_ney(
        documents(spark, list(enumerate(texts))), NgramShape(max_broadcast=100)
    )
    word_keys = np.unique(compute_word_keys(pa.array([*texts, "unseen"]))[0])
    context = compute_word_keys(pa.array(["w0 w1"]))[0][:2]
    trigrams = np.array([[*context, next_word] for next_word in word_keys]).ravel()
    assert compute_token_probabilities(
        model, trigrams, 3 * np.arange(len(word_keys) + 1)
    )[2::3].sum() == pytest.approx(1, abs=1e-5)


def test_exceeding_broadcast_threshold_causes_no_extra_pruning(spark, everything_hot):
    texts = [generate_zipf_text(seed, 200, n_types=60) for seed in range(40)]
    docs_df = documents(spark, list(enumerate(texts)))
    word_keys, offsets = compute_word_keys(pa.array(texts))
    sequences = [seq.tolist() for seq in np.split(word_keys, offsets[1:-1])]
    reference_model = build_reference_model(
        sequences, len(set(word_keys)) + 1, NgramShape.min_count
    )
    log_probs = [
        np.log([reference_model(ngram) for ngram in plain.windows([0, 0, *seq], 3)])
        for seq in sequences
    ]

    perplexities = compute_perplexities(
        spark, texts, train_kneser_ney(docs_df, NgramShape(max_broadcast=10))
    )
    assert perplexities == pytest.approx(
        [np.exp(-doc_log_probs.mean()) for doc_log_probs in log_probs], rel=1e-6
    )
    assert perplexities == compute_perplexities(spark, texts, train_kneser_ney(docs_df))


def test_rare_word_in_large_vocabulary_has_lower_perplexity_than_gibberish_with_same_suffix(
    spark,
):
    # The vocabulary and the gibberish word are synthetic.
    frequent_words = " ".join(f"w{n}" for n in range(40_000))
    model = train_kneser_ney(
        documents(
            spark, list(enumerate([frequent_words] * 3 + ["w1 walking", "w2 walking"]))
        )
    )
    rare_word_perplexity, gibberish_perplexity = compute_perplexities(
        spark, ["w3 walking", "w3 xqzzing"], model
    )
    assert rare_word_perplexity < gibberish_perplexity


def test_min_count_pruning_matches_reference_and_sums_to_one(spark, everything_hot):
    texts = [generate_zipf_text(seed, 200, n_types=60) for seed in range(40)]
    model = train_kneser_ney(
        documents(spark, list(enumerate(texts))),
        NgramShape(min_count=10, max_broadcast=10),
    )
    word_keys, offsets = compute_word_keys(pa.array(texts))
    sequences = [seq.tolist() for seq in np.split(word_keys, offsets[1:-1])]
    reference_model = build_reference_model(
        sequences, len(set(word_keys)) + 1, min_count=10
    )
    log_probs = [
        np.log([reference_model(ngram) for ngram in plain.windows([0, 0, *seq], 3)])
        for seq in sequences
    ]
    assert compute_perplexities(spark, texts, model) == pytest.approx(
        [np.exp(-doc_log_probs.mean()) for doc_log_probs in log_probs], rel=1e-6
    )

    word_keys, context = (
        np.unique(compute_word_keys(pa.array([*texts, "unseen"]))[0]),
        compute_word_keys(pa.array(["w0 w1"]))[0][:2],
    )
    trigrams = np.array([[*context, next_word] for next_word in word_keys]).ravel()
    assert compute_token_probabilities(
        model, trigrams, 3 * np.arange(len(word_keys) + 1)
    )[2::3].sum() == pytest.approx(1, abs=1e-5)


def test_each_fold_is_scored_by_unpruned_model_of_other_fold_by_default(spark):
    texts = [generate_zipf_text(seed, 20 * seed, n_types=20_000) for seed in range(60)]
    texts += [*texts[:5], f"{texts[30]} w1", "w0 " * 50]
    docs_df = documents(spark, list(enumerate(texts)))
    fold_by_id = dict(docs_df.selectExpr("doc_id", "pmod(xxhash64(text), 2)").collect())
    word_keys, offsets = compute_word_keys(pa.array(texts))
    sequences = [seq.tolist() for seq in np.split(word_keys, offsets[1:-1])]
    training_sets = [
        [seq for n, seq in enumerate(sequences) if fold_by_id[n] != fold]
        for fold in range(2)
    ]
    reference_models = [
        build_reference_model(training_set, len(set().union(*training_set)) + 1)
        for training_set in training_sets
    ]
    log_probs = [
        np.log(
            list(map(reference_models[fold_by_id[n]], plain.windows([0, 0, *seq], 3)))
        )
        for n, seq in enumerate(sequences)
    ]

    perplexities = [
        row.perplexity for row in sorted(apply_quality_rules(docs_df).collect())
    ]
    assert perplexities == pytest.approx(
        [np.exp(-doc_log_probs.mean()) for doc_log_probs in log_probs], rel=1e-6
    )


def test_scores_are_independent_of_partitioning(spark, monkeypatch):
    docs_df = documents(
        spark, [(seed, generate_zipf_text(seed, 100)) for seed in range(40)]
    )
    expected = to_sorted_rows(apply_quality_rules(docs_df))
    monkeypatch.setattr("wardcast.llm.cross_scoring._PART_TOKENS", 1500)
    monkeypatch.setattr(
        "wardcast.llm.cross_scoring.NgramShape", lambda: NgramShape(max_broadcast=20)
    )
    assert to_sorted_rows(apply_quality_rules(docs_df.coalesce(1))) == expected


def test_scoring_writes_bounded_bytes_per_word(spark):
    docs_df = table(
        spark,
        [(n, generate_text(n, 1000), "en") for n in range(200)],
        "doc_id long, text string, lang string",
    )
    stages = collect_stage_metrics(spark, lambda: apply_quality_rules(docs_df))
    assert (
        sum(stage.shuffleWriteBytes() + stage.outputBytes() for stage in stages)
        < 80 * 200_000
    )


def test_shuffled_rows_scale_at_most_linearly_with_corpus_size(spark, monkeypatch):
    monkeypatch.setattr(
        "wardcast.llm.cross_scoring.slices", partial(slices, slice_bytes=1)
    )
    monkeypatch.setattr("wardcast.llm.cross_scoring._BLOCK_TOKENS", 300)
    monkeypatch.setattr("wardcast.llm.cross_scoring._SHARD_TOKENS", 300)

    def measure_shuffled_rows(n_documents: int) -> int:
        docs_df = documents(
            spark,
            [
                (seed, generate_zipf_text(seed, 300, n_types=60))
                for seed in range(n_documents)
            ],
        )
        return count_shuffled_rows(spark, lambda: apply_quality_rules(docs_df))

    assert measure_shuffled_rows(64) <= 4 * measure_shuffled_rows(16)


def test_scores_are_unchanged_when_shards_and_blocks_exceed_max_lanes(
    spark, monkeypatch
):
    docs_df = documents(
        spark, [(seed, generate_zipf_text(seed, 100)) for seed in range(40)]
    )
    expected = to_sorted_rows(apply_quality_rules(docs_df))
    monkeypatch.setattr("wardcast.llm.cross_scoring._PART_TOKENS", 3000)
    monkeypatch.setattr("wardcast.llm.cross_scoring._SHARD_TOKENS", 100)
    monkeypatch.setattr("wardcast.llm.parcels._MAX_LANES", 2)
    assert to_sorted_rows(apply_quality_rules(docs_df)) == expected


def test_factorize_distinguishes_keys_differing_only_in_low_bits():
    codes, unique_indices = _factorize_keys(keys := np.array([9, 8, 9, -1, 8, -2, -1]))
    assert codes.tolist() == [3, 2, 3, 1, 2, 0, 1]
    assert keys[unique_indices].tolist() == [-2, -1, 8, 9]


def test_text_metrics_match_brute_force(spark):
    repetitive_rows = [
        (n, f"{generate_text(1, 5)} {generate_text(n, n)} {generate_text(1, 5)}")
        for n in (39, 40, 41)
    ]
    rows = [
        (1, generate_text(1, 9)),
        (2, generate_text(2, 10)),
        (3, "a b\na b\n \n \na b \na b"),
        *repetitive_rows,
        *make_edge_case_rows(),
    ]
    results = apply_quality_rules(
        with_conflicting_columns(documents(spark, rows))
    ).toArrow()
    assert to_sorted_rows(results.select(range(7))) == sort_rows(
        (doc_id, *plain.compute_text_metrics(text)) for doc_id, text in rows
    )
    assert set(to_sorted_rows(results.select(["base_failed", "kept"]))) <= {
        (True, False),
        (False, True),
        (False, False),
    }


def test_upper_and_lower_thresholds_are_computed_per_language(spark):
    rows = [(n, generate_zipf_text(n, 300, "a", 60), "plain") for n in range(150)]
    rows += [
        (n, generate_zipf_text(n, 300, "b", 5000), "rich") for n in range(150, 300)
    ]
    rows += [
        (300, generate_zipf_text(300, 300, "b", 5000), "plain"),
        (301, generate_zipf_text(301, 300, "a", 60), "rich"),
    ]
    rows += [(302, generate_text(302, 300), "rich"), (303, "too short", "other")]
    results = apply_quality_rules(documents(spark, rows)).collect()
    assert sorted(row.doc_id for row in results if not row.kept) == [300, 301, 302, 303]
    assert [row.doc_id for row in results if row.base_failed] == [303]
