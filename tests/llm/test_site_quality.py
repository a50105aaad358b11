import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.checking import to_sorted_rows
from tests.llm.corpus import (
    LABELS_SCHEMA,
    documents,
    make_edge_case_rows,
    generate_text,
    table,
    with_conflicting_columns,
)
from wardcast.llm.documents import read_table
from wardcast.llm.site_quality import classify_quality, filter_by_quality
from wardcast.llm.text_classifier import fit_classifier


def stub_classifier():
    """Return a stub classifier that parses each text as its probability of being high quality."""

    class StubClassifier:
        prior = 0.5

        def fault_probabilities(self, texts):
            return np.array(
                [[1 - float(text) for text in texts.to_pylist()], [0.0] * len(texts)]
            )

    return StubClassifier()


def test_predicts_held_out_labels(spark, sample_dir):
    docs_df, labels_df = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 4 == 0
    predictions_df = classify_quality(
        docs_df, fit_classifier(docs_df, labels_df.filter(~is_held_out))
    )
    held_out_rows = predictions_df.join(
        labels_df.filter(is_held_out), "doc_id"
    ).collect()
    assert (
        np.mean([row.kept for row in held_out_rows if row.quality and not row.toxic])
        > 0.95
    )
    assert np.mean([row.kept for row in held_out_rows if not row.quality]) < 0.15
    assert np.mean([row.kept for row in held_out_rows if row.toxic]) < 0.5


def test_large_sites_keep_observed_rate_and_sparse_sites_shrink_toward_prior(
    spark, everything_hot
):
    rng = random.Random(0)
    rates = {
        "good/a": 0.95,
        "good/b": 0.9,
        "good/spam": 0.3,
        "bad/a": 0.05,
        "bad/b": 0.1,
    }
    rates |= {"fine/a": 0.9, "fine/b": 0.95}
    sites = [site for site in rates for _ in range(200)]
    rows = [
        (0, str(float(rng.random() < rates[site])), None, f"https://{site}/p")
        for site in sites
    ]
    borderline_doc_sites = [
        "good/a",
        "good/spam",
        "bad/a",
        "good/new",
        "BAD/new",
        "new/a",
        "sparse/a",
    ]
    rows += [(n, "0.5", None, site) for n, site in enumerate(borderline_doc_sites, 1)]
    rows += [(0, "0.0", None, "sparse/b"), (8, "0.9999", None, "bad/a")]
    predictions = {
        row.doc_id: row
        for row in classify_quality(documents(spark, rows), stub_classifier()).collect()
    }

    assert [predictions[n].path_rate for n in (1, 2, 3)] == pytest.approx(
        [0.95, 0.3, 0.05], abs=0.08
    )
    assert [predictions[n].kept for n in (1, 2, 3, 4, 5, 8)] == [
        True,
        False,
        False,
        True,
        False,
        True,
    ]
    assert predictions[6].path_rate == pytest.approx(
        np.mean([float(row[1]) for row in rows]), abs=1e-4
    )
    assert (
        predictions[3].path_rate + 0.2
        < predictions[7].path_rate
        < predictions[6].path_rate
    )


def test_classifies_every_row_with_edge_case_documents_and_labels(spark):
    rows = [
        (
            n,
            generate_text(n, 60).replace(" ", " | " if n % 3 == 0 else " "),
            "en",
            f"site{n % 4}",
        )
        for n in range(90)
    ]
    labels = [(n, int(n % 3 > 0), None if n % 2 else 0) for n in range(60)]
    labels += [
        (None, 0, 1),
        (1, 1, 0),
        (1001, 1, 0),
        (1004, 0, 0),
        (1004, 1, 0),
        (1002, None, None),
        (5555, 0, 0),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows + make_edge_case_rows()))
    classifier = fit_classifier(
        docs_df, table(spark, labels, LABELS_SCHEMA), max_labels=55
    )
    predictions = classify_quality(docs_df, classifier).collect()
    assert len(predictions) == docs_df.count()
    assert all(0 <= row.posterior <= 1 and row.p_toxic == 0 for row in predictions)
    assert all(
        row.kept == (row.doc_id % 3 > 0)
        for row in predictions
        if row.doc_id in range(90)
    )
    assert len({row for row in predictions if row.doc_id == 1004}) == 1


def test_keeps_all_documents_when_labels_are_empty(spark):
    docs_df = documents(spark, [(1, "a | b | c"), (None, None)])
    assert to_sorted_rows(
        filter_by_quality(
            docs_df, fit_classifier(docs_df, table(spark, [], LABELS_SCHEMA))
        )
    ) == to_sorted_rows(docs_df)
