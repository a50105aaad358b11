import pytest
from pyspark.sql.functions import create_map, lit

import corpus_pipeline
from tests.checking import to_sorted_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    write_tables,
)
from wardcast.llm.bpe import ByteBpe, decode_tokens

GOOD_DOCS = [(n, generate_text(n, 80 + n, 20), "en", f"site{n % 3}") for n in range(60)]
LOW_QUALITY_DOCS = [
    (n, generate_text(n, 80).replace(" ", "### "), "en", f"site{n % 3}")
    for n in range(60, 80)
]
# "grumblewort" is a made-up insult.
TOXIC_DOCS = [
    (n, f"{generate_text(n, n, 20)} grumblewort", "en", f"site{n % 3}")
    for n in range(80, 110)
]
LABELS = [(n, int(not 60 <= n < 80), int(n >= 80)) for n in range(110) if n % 5]
BENCHMARK_ITEM = generate_text(700, 30)


def test_pipeline_removes_low_quality_toxic_duplicate_and_contaminated_text(
    spark, tmp_path
):
    long_text = generate_text(203, 700, 20)
    injected_rows = [
        (200, f"{generate_text(200, 90, 20)}\n{generate_text(1, 20)}!"),
        (201, generate_text(2, 82, 7) + " more"),
        (202, f"{generate_text(202, 90, 20)} {BENCHMARK_ITEM}"),
        (203, f"{long_text} {generate_text(700, 14)}"),
        (204, GOOD_DOCS[4][1]),
    ]
    tokens_df = corpus_pipeline.run(
        spark,
        write_tables(
            tmp_path,
            GOOD_DOCS + LOW_QUALITY_DOCS + TOXIC_DOCS + injected_rows,
            LABELS,
            [(1, BENCHMARK_ITEM)],
        ),
    )
    texts_by_id = dict(to_sorted_rows(decode_tokens(tokens_df, ByteBpe())))
    assert texts_by_id == {n: text for n, text, *_ in GOOD_DOCS} | {
        200: generate_text(200, 90, 20),
        203: f"{long_text} ",
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_filter_stage_preserves_edge_case_rows_and_input_columns(
    spark, tmp_path, name, stage
):
    extra_columns = (
        create_map(lit("a"), lit(1)).alias("twice"),
        lit(2).alias("twice"),
        lit(None).alias("a.b"),
    )
    docs_df = with_conflicting_columns(documents(spark, make_edge_case_rows())).select(
        "*", *extra_columns
    )
    result_df = stage(
        spark, docs_df, write_tables(tmp_path, benchmark=[(1, BENCHMARK_ITEM)])
    )
    rows = result_df.collect()
    assert result_df.dtypes == docs_df.dtypes
    assert all(
        row[5:] == (*(f"my {name}" for name in CONFLICTING_COLUMNS), {"a": 1}, 2, None)
        for row in rows
    )
    assert all(
        row.n_chars == (None if row.text is None else len(row.text)) for row in rows
    )
    assert {(1001, None), make_edge_case_rows()[-1]} <= {row[:2] for row in rows}
    assert [row.doc_id for row in rows].count(1004) == (
        1 if name == "near_dedup" else 2
    )


def test_empty_corpus_returns_no_tokens(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path)).collect() == []
