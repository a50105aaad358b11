"""Detect and remove evaluation benchmark passages in training documents."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from wardcast.llm.arrays import (
    binary_array,
    bytes_of,
    ranges_to_mask,
    flatten_lists,
    list_array,
    find_marked_runs,
    lengths_to_offsets,
)
from wardcast.llm.arrays import (
    offsets_to_row_indices,
    row_sums,
    span_array,
    count_values,
)
from wardcast.llm.documents import (
    DOCUMENT_KEY,
    pack_documents,
    restore_documents,
    select_texts,
)
from wardcast.llm.execution import (
    Workspace,
    materialize_for_application,
    map_texts,
    share,
)
from wardcast.llm.suffix_automaton import ItemAutomaton
from wardcast.llm.words import ALPHANUMERIC_MASK, TokenizedTexts

_MATCH_SCHEMA = """
    n_words long, n_hit long, longest_match long, item_ids array<string>,
    spans array<struct<start: long, end: long>>, clean_text string
"""


@dataclass(frozen=True)
class DecontaminationConfig:
    """Match thresholds and the benchmark size limit per automaton.

    A hit is a match of ``window`` words, or a full match of a shorter item. A document is contaminated if hits
    cover at least ``coverage_percent`` of its words. A benchmark larger than ``automaton_bytes`` is split across
    several automata, each requiring a pass over the documents. Splitting does not affect the result.
    """

    window: int = 13
    coverage_percent: int = 5
    automaton_bytes: int = 8 * 2**20


def match_benchmark(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Match each document against a suffix automaton built from the benchmark's ``item_id`` and ``text``.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. Returns one row per input row
    with ``doc_id``, ``n_words``, ``n_hit``, ``longest_match`` (in words), the sorted distinct ``item_ids`` that were
    hit, the word ``spans`` of the hits, ``clean_text`` (hits removed; null if there are none) and ``contaminated``.

    A null or empty text has no words and is clean; a null or empty item matches nothing. An item with a null id
    produces hits but is not listed. Duplicate items count once, and items with the same text are all listed.
    Documents are matched independently, so duplicate rows get identical results. If the benchmark is empty,
    every document is clean.
    """
    return _match_documents(select_texts(docs_df), ["doc_id"], benchmark_df, config)


def decontaminate(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Drop documents that ``match_benchmark`` flags as contaminated and remove any hit spans from the rest."""
    matched_df = _match_documents(
        pack_documents(docs_df), ["carried", "text"], benchmark_df, config
    )
    return restore_documents(
        matched_df.filter(~col("contaminated")), docs_df, "clean_text"
    )


def _match_documents(
    df: DataFrame,
    keep: Sequence[str],
    benchmark_df: DataFrame,
    config: DecontaminationConfig,
) -> DataFrame:
    items_df = benchmark_df.select(
        col("item_id").cast("string"), col("text").cast("string")
    ).dropna(subset="text")
    items_df = items_df.distinct()
    n_parts = math.ceil(
        (items_df.agg(F.sum(octet_length("text") + 16)).first()[0] or 1)
        / config.automaton_bytes
    )
    last_part, *earlier_parts = (
        items_df.filter(pmod(xxhash64("*"), lit(n_parts)) == part_id)
        for part_id in range(n_parts)
    )

    required_cols = list(dict.fromkeys([*keep, "text"]))
    if earlier_parts:
        earlier_matches_df = _match_benchmark_parts(
            df.select(*DOCUMENT_KEY, "text"), earlier_parts, config.window
        )
        df = df.join(earlier_matches_df, DOCUMENT_KEY, "left").select(
            *required_cols, "earlier"
        )
        matched_df = _scan(
            df, [*keep, "earlier"], last_part, config.window
        ).withColumns(
            {
                "longest_match": greatest("longest_match", "earlier.longest_match"),
                "item_ids": coalesce(
                    concat("item_ids", "earlier.item_ids"), "item_ids"
                ),
            }
        )
    else:
        matched_df = _scan(df.select(*required_cols), keep, last_part, config.window)

    n_hit = col("n_hit")
    return matched_df.drop("earlier").withColumns(
        {
            "item_ids": sort_array(array_distinct(array_compact("item_ids"))),
            "contaminated": (n_hit > 0)
            & (100 * n_hit >= config.coverage_percent * col("n_words")),
        }
    )


def _match_benchmark_parts(
    df: DataFrame, parts: Sequence[DataFrame], window: int
) -> DataFrame:
    """Return each document's key and its matches across the benchmark parts, merged into an ``earlier`` struct."""
    with Workspace(df.sparkSession, "benchmark") as workspace:
        match_dfs = [
            workspace.materialize(
                _scan(df, DOCUMENT_KEY, part, window).drop("clean_text")
            )
            for part in parts
        ]
        merged = struct(
            F.max("longest_match").alias("longest_match"),
            flatten(collect_set("item_ids")).alias("item_ids"),
            flatten(collect_set("spans")).alias("spans"),
        )
        return materialize_for_application(
            reduce(DataFrame.union, match_dfs)
            .groupBy(*DOCUMENT_KEY)
            .agg(merged.alias("earlier"))
        )


def _scan(
    df: DataFrame, keep: Sequence[str], items_df: DataFrame, window: int
) -> DataFrame:
    item_ids, texts = (column.combine_chunks() for column in items_df.toArrow().columns)
    item_words = TokenizedTexts(texts, ALPHANUMERIC_MASK, lower=True)
    broadcast = share(
        df.sparkSession,
        (ItemAutomaton(item_words.hashes(), item_words.offsets, window), item_ids),
    )
    return map_texts(
        df, lambda batch: _match_batch(batch, *broadcast.value), _MATCH_SCHEMA, keep
    )


def _match_batch(
    batch: pa.RecordBatch, automaton: ItemAutomaton, item_ids: pa.Array
) -> list:
    words = TokenizedTexts(batch["text"], ALPHANUMERIC_MASK, lower=True)
    word_to_row = offsets_to_row_indices(words.offsets)
    states, lengths = automaton.match(words.hashes(), words.offsets)
    longest_match = np.zeros(batch.num_rows, np.int32)
    np.maximum.at(longest_match, word_to_row, lengths)

    starts, ends, windows = automaton.windows(states, lengths)
    hit_mask = ranges_to_mask(starts, ends, len(words))
    if "earlier" in batch.schema.names:
        spans, offsets = flatten_lists(pc.struct_field(batch["earlier"], "spans"))
        row_starts = words.offsets[offsets_to_row_indices(offsets)]
        hit_mask |= ranges_to_mask(
            *(row_starts + bound.to_numpy() for bound in spans.flatten()), len(words)
        )

    row_indices, windows = np.divmod(
        count_values(word_to_row[starts] << 32 | windows)[0], 2**32
    )
    item_indices, counts = automaton.items_with(windows)
    row_indices, item_indices = np.divmod(
        count_values(np.repeat(row_indices, counts) << 32 | item_indices)[0], 2**32
    )
    matched_item_ids = list_array(
        item_ids.take(item_indices),
        lengths_to_offsets(np.bincount(row_indices, minlength=batch.num_rows)),
    )

    n_hit = row_sums(hit_mask, words.offsets)
    clean_texts = pc.if_else(
        n_hit > 0, _remove_matched_spans(batch["text"], words, hit_mask), None
    )
    return [
        words.counts,
        n_hit,
        longest_match.astype(np.int64),
        matched_item_ids,
        span_array(hit_mask, words.offsets),
        clean_texts,
    ]


def _remove_matched_spans(
    texts: pa.Array, words: TokenizedTexts, hit_mask: np.ndarray
) -> pa.Array:
    """Remove each run of matched words from the texts, including the separators within the run."""
    data, offsets = bytes_of(texts)
    run_starts, run_ends = find_marked_runs(hit_mask, words.offsets)
    keep_mask = ~ranges_to_mask(
        words.starts[run_starts], words.ends[run_ends - 1], len(data)
    )
    return binary_array(
        data[keep_mask], lengths_to_offsets(row_sums(keep_mask, offsets)), pa.string()
    )
