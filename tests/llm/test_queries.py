"""Test the queries on realistic tables against reference SQL, brute-force implementations or the tokenizers library."""

import inspect
import os
import zlib
from hashlib import sha256
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.checking import (
    assert_same_rows,
    sort_rows,
    to_sorted_rows,
    get_reference_sql,
)
from tests.llm import plain
from tests.llm.corpus import write_tables
from wardcast.llm import queries

QUERIES = [query for query in vars(queries).values() if inspect.isfunction(query)]
QUERIES = [
    query
    for query in QUERIES
    if list(inspect.signature(query).parameters) == ["spark", "data_dir"]
]


@pytest.fixture(scope="module")
def texts(sample_dir) -> list[tuple[int, str]]:
    return to_sorted_rows(
        pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
    )


def digest(content: str | bytes) -> str:
    return sha256(content.encode() if isinstance(content, str) else content).hexdigest()


@pytest.mark.parametrize("query", QUERIES)
def test_query_returns_no_rows_for_empty_tables(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "query", [query for query in QUERIES if get_reference_sql(query)]
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'")
    expected = connection.sql(get_reference_sql(query))
    assert to_sorted_rows(
        query(spark, sample_dir).select(expected.columns)
    ) == sort_rows(expected.fetchall())


def test_repeated_byte_strings(spark, sample_dir, texts):
    expected = [
        (*fields, len(spans), digest(deduped))
        for *fields, spans, deduped in plain.without_repeated_bytes(texts, 400)
    ]
    assert to_sorted_rows(
        queries.repeated_byte_strings(spark, sample_dir)
    ) == sort_rows(expected)


def test_gru_outperforms_unigram_baseline_on_held_out_documents(
    spark, sample_dir, texts
):
    scored_df = queries.language_model_scores(spark, sample_dir)
    expected = plain.compute_unigram_scores(
        texts, lambda doc_id: zlib.crc32(b"%d" % doc_id) % 10 == 0
    )
    assert_same_rows(to_sorted_rows(scored_df.drop("score")), sort_rows(expected))
    base_score, score = (
        scored_df.filter("held_out").groupBy().sum("base_score", "score").first()
    )
    assert score > 0.95 * base_score


def test_personal_data_spans(spark, sample_dir, texts):
    results_by_id = {
        row.doc_id: row
        for row in queries.personal_data_spans(spark, sample_dir).collect()
    }
    for doc_id, text in texts:
        spans, row = plain.find_pii(text), results_by_id[doc_id]
        serialized_spans = [":".join(map(str, span.values())) for span in spans]
        kinds = [span["kind"] for span in spans]
        assert row[1:5] == tuple(map(kinds.count, ("email", "ip", "card", "phone")))
        assert row.base_sha256 == digest(",".join(serialized_spans))
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("term")
        ] == serialized_spans


def test_token_round_trip(spark, sample_dir, texts):
    reference_tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json")
    )
    encoded = [
        (doc_id, reference_tokenizer.encode(text, add_special_tokens=False).ids, text)
        for doc_id, text in texts
    ]
    expected = [
        (doc_id, len(ids), digest(",".join(map(str, ids))), digest(text))
        for doc_id, ids, text in encoded
    ]
    assert to_sorted_rows(queries.token_round_trip(spark, sample_dir)) == sort_rows(
        expected
    )
