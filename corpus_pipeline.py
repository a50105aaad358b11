"""Convert raw documents to training tokens in five stages: ``python corpus_pipeline.py TABLES TARGET``.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels`` and
``benchmark`` tables. Every stage except the last preserves its input columns, including any extra ones, and
updates ``n_chars`` when it shortens a text. Null texts are treated as empty and remain null, null ids sort
last, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from wardcast.llm.bpe import ByteBpe, encode_texts
from wardcast.llm.decontamination import decontaminate
from wardcast.llm.documents import read_table
from wardcast.llm.execution import Workspace, materialize_for_application
from wardcast.llm.line_dedup import drop_duplicate_lines
from wardcast.llm.near_dedup import drop_near_duplicates
from wardcast.llm.queries import token_digest_columns
from wardcast.llm.site_quality import filter_by_quality
from wardcast.llm.text_classifier import fit_classifier
from wardcast.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality or toxic. Duplicate rows are kept or dropped together."""
    return filter_by_quality(
        docs, fit_classifier(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_duplicate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each line's first occurrence and drop documents that lose every line. Duplicate rows get the same result."""
    return drop_duplicate_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per cluster of exact and near duplicates, choosing the smallest id."""
    return drop_near_duplicates(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents and remove benchmark passages from the rest. Rows are evaluated independently."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, ``token_ids``, token count, and digests of the tokens and the decoded text."""
    return encode_texts(docs, ByteBpe(), round_trip=True).select(
        "doc_id", *token_digest_columns(), "token_ids"
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_duplicate_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with Workspace(spark, "pipeline") as workspace:
        for _, stage in filter_stages:
            docs = workspace.materialize(stage(spark, docs, sf_dir))
        return materialize_for_application(final_stage(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "tables",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("target", help="new folder for the tokens")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.target)


if __name__ == "__main__":
    main()
