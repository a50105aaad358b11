"""Helpers for reading a corpus, keying its documents and preserving passthrough columns across operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    length,
    lit,
    md5,
    struct,
    unhex,
    when,
    xxhash64,
)

from wardcast.sources.inputs import input_path

# Ids may be null or duplicated, so the join key combines the id and the text hash. Rows that match on both
# are treated as the same document. ``rank`` is the id, with nulls mapped to the largest value.
DOCUMENT_KEY = ["rank", "text_hash"]
NULL_RANK = 2**63 - 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(input_path(data_dir, name))


def select_texts(docs_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` (nulls become empty strings), the document key and ``extra_cols``."""
    doc_id = col("doc_id").cast("long")
    text = coalesce(col("text").cast("string"), lit(""))
    key_cols = coalesce(doc_id, lit(NULL_RANK)).alias("rank"), xxhash64(text).alias(
        "text_hash"
    )
    return docs_df.select(
        doc_id.alias("doc_id"), text.alias("text"), *key_cols, *extra_cols
    )


def pack_documents(docs_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Apply ``select_texts`` and add a ``carried`` struct with the fields ``restore_documents`` needs."""
    text_index = _find_column_index(docs_df, "text")
    row_struct = struct("*").cast(
        docs_df.toDF(*(f"c{index}" for index in range(len(docs_df.columns)))).schema
    )
    passthrough_cols = [
        row_struct[f"c{index}"].alias(f"c{index}")
        for index in range(len(docs_df.columns))
        if index != text_index
    ]
    return select_texts(
        docs_df,
        struct(isnotnull("text").alias("has_text"), *passthrough_cols).alias("carried"),
        *extra_cols,
    )


def restore_documents(
    packed_df: DataFrame, docs_df: DataFrame, new_text_col: str | None = None
) -> DataFrame:
    """Unpack rows from ``pack_documents(docs_df)`` into the original columns of ``docs_df``.

    Non-null values in ``new_text_col`` replace the text, and an integer ``n_chars`` column is updated to match.
    """
    columns = [col("carried")[f"c{index}"] for index in range(len(docs_df.columns))]
    text_index = _find_column_index(docs_df, "text")
    length_index = _find_column_index(docs_df, "n_chars")
    edited_text = col(new_text_col) if new_text_col else lit(None).cast("string")
    columns[text_index] = when(col("carried.has_text"), coalesce(edited_text, "text"))
    if length_index is not None and (dtype := docs_df.dtypes[length_index][1]) in (
        "int",
        "bigint",
    ):
        columns[length_index] = coalesce(
            length(edited_text).cast(dtype), columns[length_index]
        )
    return packed_df.select(*columns).toDF(*docs_df.columns)


def digest(content: Column | str) -> Column:
    """Return the 16-byte MD5 digest of the content. The risk of accidental collisions in a corpus is negligible."""
    return unhex(md5(content))


def _find_column_index(docs_df: DataFrame, name: str) -> int | None:
    return next(
        (
            index
            for index, column in enumerate(docs_df.columns)
            if column.lower() == name
        ),
        None,
    )
