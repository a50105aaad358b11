"""Queries that run each operator on a directory's full ``documents`` table, replacing large outputs with digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, sha2, size, transform

from wardcast.llm.bpe import ByteBpe, encode_texts
from wardcast.llm.decontamination import match_benchmark
from wardcast.llm.documents import read_table
from wardcast.llm.identifiers import IDENTIFIER_TYPES
from wardcast.llm.line_dedup import dedup_lines
from wardcast.llm.lm_scoring import score_documents
from wardcast.llm.near_dedup import cluster_near_duplicates
from wardcast.llm.pii import sanitize
from wardcast.llm.quality_rules import apply_quality_rules
from wardcast.llm.site_quality import classify_quality
from wardcast.llm.substring_dedup import remove_repeated_windows
from wardcast.llm.suffix_dedup import remove_repeated_bytes
from wardcast.llm.text_classifier import fit_classifier


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the ``benchmark`` table and the items it matches."""
    matched_df = match_benchmark(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return matched_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        _sha256(array_join("item_ids", ",")).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


def fuzzy_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lines removed from each document as exact or near duplicates of earlier lines in the corpus."""
    deduped_df = dedup_lines(read_table(spark, data_dir, "documents"))
    return deduped_df.select(
        "doc_id",
        "n_lines",
        "n_removed",
        "removed_lines",
        _sha256("kept_text").alias("kept_sha256"),
    )


def repeated_word_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing the 13-word windows that occur in an earlier document."""
    deduped_df = remove_repeated_windows(read_table(spark, data_dir, "documents"))
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", _sha256("kept_text").alias("kept_sha256")
    )


def repeated_byte_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing the 400-byte substrings that occur more than once in the corpus."""
    deduped_df = remove_repeated_bytes(read_table(spark, data_dir, "documents"))
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        _array_size("spans").alias("n_spans"),
        _sha256("kept_bytes").alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under count-based and recurrent models trained on a 90% split."""
    return score_documents(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def quality_posteriors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each document is high quality and non-toxic, using ``labels`` and site priors."""
    docs = read_table(spark, data_dir, "documents")
    return classify_quality(
        docs, fit_classifier(docs, read_table(spark, data_dir, "labels"))
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics and whether it passes the heuristic and perplexity filters."""
    return apply_quality_rules(read_table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans in each document that contain personal identifiers or terms that disclose them."""

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return _array_size(F.filter("spans", lambda span: span.kind == kind)).alias(
            f"n_{kind}"
        )

    return sanitize(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_spans(kind.name) for kind in IDENTIFIER_TYPES),
        _sha256(
            format_spans(F.filter("spans", lambda span: span.kind != "term"))
        ).alias("base_sha256"),
        format_spans("spans").alias("spans"),
        _sha256("sanitized_text").alias("sanitized_sha256"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with the default byte-level vocabulary, and summarize both results."""
    encoded_df = encode_texts(
        read_table(spark, data_dir, "documents"), ByteBpe(), round_trip=True
    )
    return encoded_df.select("doc_id", *token_digest_columns())


def token_digest_columns() -> list[Column]:
    """Return columns for the token count and the digests of ``token_ids`` and the ``decoded`` text."""
    return [
        _array_size("token_ids").alias("n_tokens"),
        _sha256(array_join(col("token_ids").cast("array<string>"), ",")).alias(
            "ids_sha256"
        ),
        _sha256("decoded").alias("decoded_sha256"),
    ]


def _array_size(array: Column | str) -> Column:
    return size(array).cast("long")


def _sha256(content: Column | str) -> Column:
    return sha2(content, 256)
