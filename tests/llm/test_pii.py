"""Tests for PII detection and redaction. All addresses, numbers and names are synthetic."""

import math
import random

import pytest

from tests.checking import sort_rows, to_sorted_rows, collect_stage_metrics
from tests.llm import plain
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    table,
    with_conflicting_columns,
)
from wardcast.llm.pii import SanitizationPolicy, find_sensitive_terms, sanitize

FRAGMENTS = [
    "ann",
    "@",
    "example.com",
    ".",
    "1",
    "25",
    "256",
    "007",
    " ",
    "-",
    "+",
    "(",
    ")",
    "_",
    "é",
    "\U0001f600",
]
FRAGMENTS += [
    "4111 1111 1111 1111",
    "4111-1111-1111-1112",
    "10.0.0.1",
    "+1 (555) 010-0199",
    "a@b.c",
    "\n",
    "\ufeff",
]


def test_pii_spans_match_reference_patterns(spark):
    rng = random.Random(0)
    rows = [
        (n, "".join(rng.choices(FRAGMENTS, k=rng.randrange(25)))) for n in range(1000)
    ] + make_edge_case_rows()
    rows += enumerate(
        [
            "1 " * 30_000,
            "x@y" + ".z" * 30_000,
            "é 10.0.0.1, " * 5000,
            "1" * 40 + ".1.1.1",
        ],
        2001,
    )
    sanitized_df = sanitize(
        with_conflicting_columns(documents(spark, rows)),
        SanitizationPolicy(max_disclosure=1.0),
    )
    assert to_sorted_rows(sanitized_df.select("doc_id", "spans")) == sort_rows(
        (n, plain.find_pii(text)) for n, text in rows
    )


def test_sensitive_terms_are_generalized_or_removed(spark, everything_hot):
    rows = [(n, f"{generate_text(n, 30)} write to the zoo") for n in range(200)]
    rows += [
        (n, f"case{n}: write to Zorbo Qux, Z.Q@example.com") for n in range(200, 205)
    ]
    rows += [(n, "Only copies link Wibble with 10.0.0.1") for n in range(210, 220)]
    rows += [
        (220, "\ufeff\U0001f600 ZORBO left"),
        (221, "+4111 1111 1111 1111@example.com or +1 555 010 0199."),
    ]
    docs_df = documents(spark, rows)
    removed_terms = "qux z q example only copies link wibble with 10 0 1".split()
    expected = [
        ("zorbo", "zo*"),
        ("com", "co*"),
        *((term, "") for term in removed_terms),
    ]
    assert to_sorted_rows(
        find_sensitive_terms(docs_df).select("term", "replacement")
    ) == sort_rows(expected)

    sanitized_df = sanitize(docs_df)
    assert not any(
        keyword in sanitized_df._jdf.queryExecution().executedPlan().toString()
        for keyword in ("Python", "Arrow")
    )
    results_by_id = {
        row.doc_id: ([tuple(span) for span in row.spans], row.sanitized_text)
        for row in sanitized_df.collect()
    }
    assert all(results_by_id[n] == ([], text) for n, text in rows[:200])
    assert results_by_id[200] == (
        [("term", 18, 23), ("term", 24, 27), ("email", 29, 44)],
        "case200: write to zo* , [EMAIL]",
    )
    term_spans = [
        ("term", *span) for span in [(0, 4), (5, 11), (12, 16), (17, 23), (24, 28)]
    ]
    assert results_by_id[210] == ([*term_spans, ("ip", 29, 37)], "     [IP]")
    assert results_by_id[220] == ([("term", 3, 8)], "\ufeff\U0001f600 zo* left")
    assert results_by_id[221][1] == "+[CARD] or [PHONE]."


def test_detects_sensitive_terms_that_are_rare_or_far_from_identifier(spark):
    filler = generate_text(1, 60)
    rows = [(n, filler) for n in range(2000)] + [
        (2000, f"Once once@example.com {filler} Common")
    ]
    rows += [(n, f"Twice 10.0.0.2 {filler}") for n in (2001, 2002)]
    rows += [(n, f"Distant {filler} +1 555 010 0199") for n in range(2003, 2008)] + [
        (2008, "Common")
    ]
    disclosure_by_term = {
        row.term: row.disclosure
        for row in find_sensitive_terms(documents(spark, rows)).collect()
    }
    for term, n_documents in [("once", 1), ("twice", 2), ("distant", 5)]:
        prior = n_documents / (len(rows) + 1)
        assert disclosure_by_term[term] == pytest.approx(
            1 - math.log((n_documents + prior) / (n_documents + 1), prior)
        )
    assert not disclosure_by_term.keys() & {"common", *filler.split()}


def test_texts_without_sensitive_terms_are_not_shuffled(spark, no_broadcasts):
    rng = random.Random(0)
    rows = [(n, "".join(rng.choices("!#$%&*,/:;<=>?[]", k=2000))) for n in range(500)]
    rows += [(n, "Zorbo 10.0.0.1") for n in range(500, 510)]
    sanitized_df = sanitize(table(spark, rows, "doc_id long, text string"))
    actual = []
    stages = collect_stage_metrics(
        spark,
        lambda: actual.extend(
            to_sorted_rows(sanitized_df.select("doc_id", "sanitized_text"))
        ),
    )
    assert actual == sort_rows([*rows[:500], *((n, " [IP]") for n in range(500, 510))])
    assert sum(stage.shuffleWriteBytes() for stage in stages) < 100_000
