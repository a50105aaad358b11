"""Exact substring deduplication using sparse suffix arrays.

A window is ``min_bytes`` consecutive bytes of a text. Its anchor is its minimizer: the position in its first half
where the following bytes have the smallest hash, so identical windows have their anchors at the same offset.
Consecutive windows that share an anchor form a segment (``piece`` in column names), and the half window starting
at the anchor is the segment's core. Identical windows therefore lie in segments with identical cores, so only the
suffixes at anchors need sorting, grouped by core: once forwards and once backwards. Two windows are identical if
the suffixes at their anchors share a long enough common prefix in both directions.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    explode,
    floor,
    format_string,
    greatest,
    inline,
    least,
    length,
    lit,
    sequence,
    struct,
    substring,
    xxhash64,
)

from wardcast.llm.arrays import (
    binary_array,
    bytes_of,
    ranges_to_mask,
    flatten_lists,
    mix64,
    odd_multipliers,
    lengths_to_offsets,
)
from wardcast.llm.arrays import (
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    run_offsets,
    span_array,
)
from wardcast.llm.deep_shallow import common_prefix_length, sort_suffixes
from wardcast.llm.documents import DOCUMENT_KEY, digest, select_texts
from wardcast.llm.execution import (
    Workspace,
    batch_by_size,
    materialize_for_application,
    look_up,
    map_groups,
    map_texts,
    slices,
)
from wardcast.llm.words import sliding_uint64_view, keep_prefix_bytes

_SEGMENT_SCHEMA = (
    "rank long, text_hash long, start int, size int, anchor int, core long"
)
_RESULT_SCHEMA = "n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, kept_bytes binary"

_ANCHOR_BATCH_BYTES = 2**16
_SPLIT_FACTOR = 16


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 400, sort_pieces: int = 2_000
) -> DataFrame:
    """Remove every byte covered by a window of ``min_bytes`` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within one text; matches never span texts.
    Each output row has ``doc_id``, ``n_bytes``, ``n_removed``, the removed byte ``spans`` and ``kept_bytes``, which
    may begin or end mid-character. Nothing is removed from null, empty or short texts. Ids are ignored, so a
    duplicate row counts as another occurrence. A core with more than ``sort_pieces`` distinct segments is split
    further, which does not affect the result.
    """
    rows = select_texts(docs)
    anchor_range = min_bytes // 2 + 1

    def segment_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        segmented = (
            _split_into_segments(batch, min_bytes, anchor_range)
            for batch in slices(batches, _ANCHOR_BATCH_BYTES)
        )
        return map(pa.concat_batches, batch_by_size(segmented, 2**20))

    with Workspace(docs.sparkSession, "suffixes") as workspace:
        texts = rows.select(*DOCUMENT_KEY, "text")
        segments = workspace.materialize(
            texts.mapInArrow(segment_partition, _SEGMENT_SCHEMA)
        )
        shared_cores = workspace.materialize(
            segments.groupBy("core").count().filter(col("count") > 1)
        )
        candidate_ranges = look_up(
            segments, shared_cores, ["core"], "count", "inner"
        ).groupBy(*DOCUMENT_KEY)
        candidate_ranges = candidate_ranges.agg(
            collect_set(struct("start", "size", "anchor")).alias("pieces")
        )

        candidates = texts.withColumn("text", col("text").cast("binary")).join(
            candidate_ranges, DOCUMENT_KEY
        )
        candidates = candidates.select(*DOCUMENT_KEY, "text", inline("pieces")).select(
            struct(*DOCUMENT_KEY).alias("source"),
            "start",
            "anchor",
            substring("text", col("start") + 1, col("size")).alias("bytes"),
            lit(1).alias("copies"),
        )
        repeats = _find_repeated_ranges(
            candidates, min_bytes, anchor_range, sort_pieces, workspace
        ).select("source.*", "start", "end")
        repeats = materialize_for_application(
            repeats.groupBy(*DOCUMENT_KEY).agg(
                collect_set(struct("start", "end")).alias("repeats")
            )
        )
    return map_texts(
        rows.join(repeats, DOCUMENT_KEY, "left").select("doc_id", "text", "repeats"),
        _remove_spans,
        _RESULT_SCHEMA,
    )


def _split_into_segments(
    batch: pa.RecordBatch, width: int, anchor_range: int
) -> pa.RecordBatch:
    """Split texts into segments, choosing each window's anchor from its first ``anchor_range`` positions."""
    data, offsets = bytes_of(batch["text"])
    chunks = sliding_uint64_view(data.tobytes())
    core_bytes = width - anchor_range + 1
    minimizers = (
        keep_prefix_bytes(chunks, core_bytes) * odd_multipliers(1, seed=8) >> 32 << 32
    )
    minimizers |= np.arange(len(minimizers), dtype=np.uint64)
    n_covered = 1
    while step := min(n_covered, anchor_range - n_covered):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        n_covered = n_covered + step

    window_starts = concat_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - width + 1, 0)
    )
    segment_offsets = run_offsets(minimizers[window_starts])
    starts = window_starts[segment_offsets[:-1]]
    anchors = minimizers[starts].astype(np.uint32)
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    core_hashes = np.zeros(len(starts), np.uint64)
    for shift, multiplier in zip(
        range(0, core_bytes, 8), odd_multipliers(core_bytes, seed=9)
    ):
        core_hashes += mix64(
            keep_prefix_bytes(chunks[anchors + shift], core_bytes - shift) * multiplier
        )
    return pa.record_batch(
        {
            **{name: batch[name].take(row_indices) for name in DOCUMENT_KEY},
            "start": (starts - offsets[row_indices]).astype(np.int32),
            "size": (np.diff(segment_offsets) + width - 1).astype(np.int32),
            "anchor": (anchors - starts).astype(np.int32),
            "core": core_hashes.view(np.int64),
        }
    )


def _find_repeated_ranges(
    segments: DataFrame,
    width: int,
    anchor_range: int,
    sort_pieces: int,
    workspace: Workspace,
) -> DataFrame:
    """Return the ``source``, ``start`` and ``end`` of the byte range covered by each segment's repeated windows.

    Each segment has a ``source``, a ``start`` offset in that source, its ``bytes``, an ``anchor`` offset into them
    (less than ``anchor_range``) and the number of ``copies`` it represents. Segments are deduplicated before sorting.
    """
    segment_key = digest(concat(format_string("%d ", "anchor").cast("binary"), "bytes"))
    segments = workspace.materialize(segments.withColumn("piece", segment_key))
    distinct = segments.groupBy("piece", "anchor", "bytes").agg(
        F.sum("copies").alias("copies")
    )
    core_hash = xxhash64(
        substring("bytes", col("anchor") + 1, width - anchor_range + 1)
    )
    distinct = workspace.materialize(distinct.withColumn("core", core_hash))
    skewed_cores = workspace.materialize(
        distinct.groupBy("core").count().filter(col("count") > sort_pieces)
    )

    def find_repeats_by_core(df: DataFrame) -> DataFrame:
        schema = "piece binary, uses long, first int, last int"
        return map_groups(
            df,
            "core",
            lambda batch: _find_repeated_windows(batch, width, anchor_range),
            schema,
        )

    if anchor_range == 1 or skewed_cores.isEmpty():
        repeats = find_repeats_by_core(distinct)
    else:
        flagged = look_up(distinct, skewed_cores, ["core"], "count")
        step = math.ceil(anchor_range / _SPLIT_FACTOR)
        subsegments = _split(flagged.filter(col("count").isNotNull()), width, step)
        subranges = _find_repeated_ranges(
            subsegments, width, step, sort_pieces, workspace
        ).groupBy("source.piece", "source.copies")
        repeats = find_repeats_by_core(flagged.filter(col("count").isNull())).union(
            subranges.agg(F.min("start"), F.max("end") - width)
        )

    matched = look_up(
        segments.select("piece", "source", "start"),
        workspace.materialize(repeats),
        ["piece"],
        "uses",
        "inner",
    )
    first, last = (col("start") + col(name) for name in ("first", "last"))
    return matched.select("source", first.alias("start"), (last + width).alias("end"))


def _split(segments: DataFrame, width: int, step: int) -> DataFrame:
    """Split segments into subsegments of up to ``step`` windows, counting backwards from the anchor.

    Fewer windows share a longer core, which is a more selective grouping key; a single window is its own core.
    """
    n_windows = length("bytes") - width + 1
    anchor = col("anchor")

    def get_part_index(start: Column) -> Column:
        return floor((anchor - start) / step).cast("int")

    parts = segments.withColumn(
        "part", explode(sequence(get_part_index(n_windows - 1), get_part_index(lit(0))))
    )
    new_anchor = anchor - col("part") * step
    first = greatest(new_anchor - step + 1, lit(0))
    last = least(new_anchor, n_windows - 1)
    return parts.select(
        struct("piece", "copies").alias("source"),
        first.alias("start"),
        (new_anchor - first).alias("anchor"),
        substring("bytes", first + 1, last - first + width).alias("bytes"),
        "copies",
    )


def _find_repeated_windows(
    batch: pa.RecordBatch, width: int, anchor_range: int
) -> pa.RecordBatch:
    """Return each segment's first and last repeated window, if any. Windows in between cover no additional bytes."""
    anchors = batch["anchor"].to_numpy()
    copies = batch["copies"].to_numpy()
    segments = list(zip(batch["bytes"].to_pylist(), anchors.tolist()))
    forward_ranks, forward_lcp = _build_suffix_array(
        [segment[anchor:] for segment, anchor in segments]
    )
    backward_ranks, backward_lcp = _build_suffix_array(
        [segment[:anchor][::-1] for segment, anchor in segments]
    )

    last_window = np.diff(bytes_of(batch["bytes"])[1]) - width
    first = np.where(copies > 1, 0, anchor_range)
    last = np.where(copies > 1, last_window, -1)
    for shift in range(anchor_range):
        # Select the segments with a window starting `shift` bytes before the anchor and group them by common prefix.
        candidates = np.flatnonzero(
            (shift <= anchors) & (anchors - shift <= last_window)
        )
        forward_groups = np.cumsum(forward_lcp < width - shift)[
            forward_ranks[candidates]
        ]
        backward_groups = np.cumsum(backward_lcp < shift)[backward_ranks[candidates]]
        _, groups, counts = np.unique(
            forward_groups << 32 | backward_groups,
            return_inverse=True,
            return_counts=True,
        )
        repeated = candidates[counts[groups] > 1]
        first[repeated] = np.minimum(first[repeated], anchors[repeated] - shift)
        last[repeated] = np.maximum(last[repeated], anchors[repeated] - shift)
    columns = {
        "piece": batch["piece"],
        "uses": copies,
        "first": first.astype(np.int32),
        "last": last.astype(np.int32),
    }
    return pa.record_batch(columns).filter(last >= 0)


def _build_suffix_array(suffixes: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's sort rank and, per rank, the longest common prefix (LCP) length with the previous rank."""
    order = sort_suffixes(suffixes)
    lcp = [
        0,
        *(
            common_prefix_length(suffixes[a], suffixes[b])
            for a, b in zip(order, order[1:])
        ),
    ]
    return np.argsort(order), np.array(lcp)


def _remove_spans(batch: pa.RecordBatch) -> list:
    data, offsets = bytes_of(batch["text"])
    repeats, repeat_offsets = flatten_lists(batch["repeats"])
    text_starts = offsets[offsets_to_row_indices(repeat_offsets)]
    is_removed = ranges_to_mask(
        *(text_starts + bound.to_numpy() for bound in repeats.flatten()), len(data)
    )
    n_bytes = np.diff(offsets)
    n_removed = row_sums(is_removed, offsets)
    kept_bytes = binary_array(
        data[~is_removed], lengths_to_offsets(n_bytes - n_removed)
    )
    return [n_bytes, n_removed, span_array(is_removed, offsets), kept_bytes]
