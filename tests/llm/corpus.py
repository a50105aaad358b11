"""Small test corpora. All texts, including any personal data, are synthetic."""

import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_arrow_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"
BENCHMARK_SCHEMA = "item_id long, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "rank text_hash carried node root block n_words spans kept lines terms host held_out row c0 new_text".split()

_SYLLABLES = "ka lo mi su ne ra to vi é ßo 日 ba".split()


def generate_text(seed: int, n_words: int, words_per_line: int = 0) -> str:
    """Generate deterministic text from a large vocabulary. For a given seed, shorter texts are prefixes of longer ones."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    step = words_per_line or max(n_words, 1)
    return "\n".join(
        " ".join(words[start : start + step]) for start in range(0, n_words, step)
    )


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    """Apply ``n_edits`` random word substitutions, deletions or insertions."""
    rng, words = random.Random(seed), text.split(" ")
    for edit in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + 1] = rng.choice(
            [[f"x{seed}y{edit}"], [], [words[position], f"x{seed}y{edit}"]]
        )
    return " ".join(words)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return ``(doc_id, text)`` rows with nulls, duplicate rows and ids, unusual whitespace, and long or periodic texts."""
    shared_text = generate_text(900, 120, 15)
    return [
        (1001, None),
        (1002, ""),
        (1003, " \t\r\n\v\f \n"),
        (None, None),
        (None, shared_text),
        (None, generate_text(901, 30)),
        (1004, shared_text),
        (1004, shared_text),
        (1005, generate_text(902, 90, 9)),
        (1005, generate_text(903, 20) + "\n" + generate_text(902, 90, 9)),
        (
            -7,
            "One\r\n\r\nOne\r\ntwo\xa0words \x00 \U0001f600\U0001f600 \ufeffÀB \x1c\x85 <|endoftext|> it's #$%",
        ),
        (2**62, "word"),
        (1006, "a" * 1500),
        (1007, "ab cd " * 300),
        (1008, generate_text(904, 30_000, 400)),
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a three-partition DataFrame from ``(doc_id, text)`` rows with optional language and source."""
    return table(spark, _fill_document_columns(rows), DOCUMENTS_SCHEMA).repartition(3)


def table(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(ddl, rows))


def write_tables(
    data_dir: Path, docs: Sequence = (), labels: Sequence = (), benchmark: Sequence = ()
) -> str:
    """Write the three input tables to a directory and return its path."""
    tables = {
        "documents": (DOCUMENTS_SCHEMA, _fill_document_columns(docs)),
        "labels": (LABELS_SCHEMA, labels),
        "benchmark": (BENCHMARK_SCHEMA, benchmark),
    }
    for name, schema_and_rows in tables.items():
        pq.write_table(make_arrow_table(*schema_and_rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: lit(f"my {name}") for name in CONFLICTING_COLUMNS})


def _fill_document_columns(rows: Sequence[tuple]) -> list[tuple]:
    return [
        (*row, None, None)[:4] + (None if row[1] is None else len(row[1]),)
        for row in rows
    ]
