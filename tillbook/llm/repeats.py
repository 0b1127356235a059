"""Exact substring deduplication: remove every repeated passage in a corpus using suffix arrays.

A corpus is too large for one suffix array, so windows (substrings of the match length) are first
partitioned into q-gram buckets. A window's anchor is its minimizer, the q-gram with the smallest
hash. Equal windows have the same anchor, and adjacent windows usually do, so consecutive windows
are shuffled together as one piece of text.

1. Shuffle only the anchors to find those that occur more than once. All other text is unique.
2. Extract the pieces for the repeated anchors. If too many distinct pieces share an anchor, split
   them again by longer q-grams, and finally by whole windows, so that every bucket fits in a task.
3. Sort the suffixes of whole buckets by bucket-pointer refinement (Schuermann and Stoye, "An
   incomplex algorithm for fast suffix array construction", 2007). Pieces are deduplicated first.

Hashes only determine a window's bucket; repeats are confirmed by comparing bytes. Window length
is measured in bytes or in words, and the steps are the same for both kinds of `units`.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    lit,
    struct,
    when,
    xxhash64,
)

from tillbook.llm.arrays import (
    slice_by_budget,
    run_start_mask,
    columns,
    expand_ranges,
    flatten_to_bytes,
    pack_ngrams,
    spans,
    rebatch_by_group,
    hash_windows,
)
from tillbook.llm.tables import unique_column_name, settle, document_key, to_utf8_bytes
from tillbook.llm.units import MatchLength, length_in_bytes, length_in_words
from tillbook.operators.frames import union_all
from tillbook.session import temporary_stages

MIN_PASSAGE_BYTES = 400
MIN_PASSAGE_WORDS = 51

_MAX_PIECES = 2048
_INITIAL_DEPTH = 8
_NARROWING_FACTOR = 16
_SORTED_UNITS, _CUT_BYTES = 2**16, 2**22
_LOCATION_SCHEMA = "id bigint, digest bigint, start int, anchor bigint"
_PIECES_SCHEMA = f"{_LOCATION_SCHEMA}, piece binary"
_SPANS_TYPE = "array<struct<start: int, stop: int>>"
_LETTERS = re.compile(rb"[0-9A-Za-z\x80-\xff]*")


def with_repeats_removed(
    documents: DataFrame,
    length: int = MIN_PASSAGE_BYTES,
    max_pieces: int = _MAX_PIECES,
    output_col: str = "cut",
    passage_words: int | None = None,
) -> DataFrame:
    """Add a struct column `output_col` holding each `text` with its repeated substrings removed.

    Texts are treated as UTF-8 bytes, and null as empty. A byte is removed if it is covered by a
    substring of `length` bytes that also occurs elsewhere in the input, including overlapping
    occurrences in the same text. Every copy of a passage is removed, and duplicate rows count as
    repeats of each other. Matches never cross text boundaries.

    The struct contains `spans`, the maximal removed ranges as (start, stop) byte offsets, and
    `kept`, the remaining bytes. If `passage_words` is set, it also contains `passages`: the ranges
    covered by repeated substrings of that many words, regardless of their length in bytes. These
    are reported but not removed.

    All rows and other columns are preserved; `doc_id` may be null or duplicated. Texts are never
    truncated, and empty input gives empty output. Buckets with more than about `max_pieces`
    pieces are split, which does not affect the result.
    """

    def remove_spans(text: pa.Scalar, found: pa.Scalar) -> tuple[list, bytes | None]:
        ranges = _merge_spans(found)
        return ranges, (
            b"".join(_iter_uncovered_parts(text.as_py(), ranges)) if ranges else None
        )

    @arrow_udf(f"struct<spans: {_SPANS_TYPE}, kept: binary>")
    def remove_spans_udf(texts: pa.Array, found: pa.Array) -> pa.Array:
        result_type = pa.struct([("spans", found.type), ("kept", texts.type)])
        return pa.array(list(map(remove_spans, texts, found)), result_type)

    @arrow_udf(_SPANS_TYPE)
    def merge_spans_udf(found: pa.Array) -> pa.Array:
        return pa.array(list(map(_merge_spans, found)), found.type)

    spans_col = unique_column_name(documents, f"{output_col}_spans")
    match_lengths = {"bytes": length_in_bytes(length)}
    # Only send texts that contain repeats to the Python worker.
    has_repeats = col(spans_col)["bytes"].isNotNull()
    text = to_utf8_bytes("text")
    result = remove_spans_udf(when(has_repeats, text), col(spans_col)["bytes"])
    result = when(has_repeats, result).otherwise(result.withField("kept", text))
    if passage_words is not None:
        match_lengths["words"] = length_in_words(passage_words)
        result = result.withField("passages", merge_spans_udf(col(spans_col)["words"]))
    return (
        _with_spans(documents, match_lengths, max_pieces, spans_col)
        .withColumn(output_col, result)
        .drop(spans_col)
    )


def drop_repeated_passages(
    documents: DataFrame,
    min_bytes: int = MIN_PASSAGE_BYTES,
    min_words: int = MIN_PASSAGE_WORDS,
) -> DataFrame:
    """Remove every repeated substring of `min_bytes` bytes or `min_words` words from `text`.

    Both rules match exactly, in texts of any length. A partially removed character is removed
    entirely, as are the letters of the first and last word of a `min_words` match. A row is
    dropped if only whitespace remains after removal. Rows without repeats, including null and
    empty texts, are unchanged, as are all other columns. Empty input gives empty output.
    """

    def clean_text(text: bytes | None, found: pa.Scalar) -> str | None:
        if text is None:
            return None
        ranges = _merge_spans(found["bytes"]) + _expand_to_word_boundaries(
            text, _merge_spans(found["words"])
        )
        # Decode each part separately so that fragments of two characters cannot form a new one.
        return "".join(
            part.decode(errors="ignore") for part in _iter_uncovered_parts(text, ranges)
        )

    @arrow_udf("string")
    def clean_text_udf(texts: pa.Array, found: pa.Array) -> pa.Array:
        return pa.array(list(map(clean_text, texts.to_pylist(), found)), pa.string())

    spans_col = unique_column_name(documents, "spans")
    has_repeats = col(spans_col).isNotNull()
    # Mark the UDF nondeterministic to prevent filter pushdown, which would evaluate it twice.
    cleaned = clean_text_udf.asNondeterministic()(
        when(has_repeats, to_utf8_bytes("text")), spans_col
    )
    match_lengths = {
        "bytes": length_in_bytes(min_bytes),
        "words": length_in_words(min_words),
    }
    return (
        _with_spans(documents, match_lengths, _MAX_PIECES, spans_col)
        .withColumn("text", coalesce(cleaned, "text"))
        .filter(~has_repeats | col("text").rlike(r"\S"))
        .drop(spans_col)
    )


def find_shared_suffixes(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> np.ndarray:
    """Return the suffix array entries that share their first `length` items with another suffix.

    Suffixes are first bucketed by their leading q-gram. Each pass sorts every bucket by the bucket
    pointer of the suffix a fixed offset ahead, then updates the pointers so that the next pass
    compares twice as long a prefix (prefix doubling). A suffix is discarded once it is alone in
    its bucket, points to a suffix that is, or reaches the end of its text.
    """
    remaining = (
        np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    ).astype(np.int32)
    depth = min(length, _INITIAL_DEPTH) if data.itemsize == 1 else 1
    suffixes = np.flatnonzero(remaining >= depth)
    keys = (pack_ngrams(data, depth) if depth > 1 else data)[suffixes]
    order = np.argsort(keys)
    while True:
        is_start = run_start_mask(keys[order])
        is_shared = ~(is_start & np.append(is_start[1:], True))
        suffixes = suffixes[order[is_shared]]
        buckets = np.cumsum(is_start[is_shared])
        if depth == length or not len(suffixes):
            return suffixes
        pointers = np.zeros(len(data) + depth, np.int32)
        pointers[suffixes] = buckets
        offset = min(depth, length - depth)
        depth += offset
        next_buckets = pointers[suffixes + offset]
        is_candidate = (next_buckets > 0) & (remaining[suffixes] >= depth)
        suffixes = suffixes[is_candidate]
        keys = (buckets << 32 | next_buckets)[is_candidate]
        order = np.argsort(keys, kind="stable")


def _with_spans(
    documents: DataFrame,
    match_lengths: dict[str, MatchLength],
    max_pieces: int,
    output_col: str,
) -> DataFrame:
    """Add repeated spans as `output_col`, one field per match length, or null if there are none."""
    spark, span_dfs = documents.sparkSession, []
    with temporary_stages(spark, keep_last=True):
        for name, match_length in match_lengths.items():
            with temporary_stages(spark, keep_last=True):
                span_dfs.append(
                    _find_repeated_spans(documents, match_length, max_pieces).toDF(
                        "key", name
                    )
                )
        spans_struct = struct(
            *(any_value(name, True).alias(name) for name in match_lengths)
        )
        repeats = settle(
            union_all(span_dfs).groupBy("key").agg(spans_struct.alias("spans"))
        )
    key_col = unique_column_name(documents, f"{output_col}_key")
    keyed_df = documents.withColumn(key_col, document_key())
    return keyed_df.join(repeats.toDF(key_col, output_col), key_col, "left").drop(
        key_col
    )


def _find_repeated_spans(
    documents: DataFrame, match_length: MatchLength, max_pieces: int
) -> DataFrame:
    """Return the key and repeated spans of each text that has repeats. Spans may overlap."""
    texts = documents.select(
        document_key().alias("key"), to_utf8_bytes("text").alias("text")
    )
    num_qgrams = max(1, match_length.length * 2 // 3)

    def split_into_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_size(batches):
            runs = pa.RecordBatch.from_struct_array(batch["runs"].flatten())
            rows = np.repeat(np.arange(len(batch)), batch["runs"].value_lengths())
            yield from _extract_pieces(
                batch, rows, *columns(runs, "start", "windows", "anchor"), match_length
            )

    def find_bucket_repeats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(
            batches, "anchor", _SORTED_UNITS // match_length.length
        ):
            yield _find_repeats_in_batch(batch, match_length)

    candidates = texts.join(
        _find_candidate_runs(texts, match_length, num_qgrams), "key"
    )
    full_texts = candidates.select("key.*", lit(0).alias("start"), "text", "runs")
    pieces = settle(full_texts.mapInArrow(split_into_pieces, _PIECES_SCHEMA))
    pieces = _split_skewed_buckets(pieces, match_length, num_qgrams, max_pieces)
    piece_id = xxhash64("piece").alias("piece_id")
    repeats = settle(
        pieces.groupBy("anchor", "piece")
        .agg(count("*").alias("copies"))
        .select("*", piece_id)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            find_bucket_repeats, "anchor bigint, piece_id bigint, first int, end int"
        )
    )
    span = expr("struct(start + first AS start, start + end AS stop)")
    return settle(
        pieces.select(struct("id", "digest").alias("key"), "start", "anchor", piece_id)
        .join(repeats, ["anchor", "piece_id"])
        .groupBy("key")
        .agg(collect_set(span).alias("spans"))
    )


def _find_candidate_runs(
    texts: DataFrame, match_length: MatchLength, num_qgrams: int
) -> DataFrame:
    """Return each text's runs of windows whose anchor occurs more than once in the corpus."""

    def emit_anchor_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_size(batches):
            rows, starts, window_counts, anchors, has_tie = _compute_anchor_runs(
                batch["text"], match_length, num_qgrams
            )
            _, first_indices, inverse, counts = np.unique(anchors, True, True, True)
            yield pa.record_batch(
                _build_location_columns(batch, rows, starts, anchors)
                | {
                    "windows": window_counts.astype(np.int32),
                    "seen_twice": has_tie | (counts[inverse] > 1),
                    "is_witness": first_indices[inverse] == np.arange(len(rows)),
                }
            )

    schema = f"{_LOCATION_SCHEMA}, windows int, seen_twice boolean, is_witness boolean"
    runs = texts.select("key.*", "text").mapInArrow(emit_anchor_runs, schema)
    # One run per anchor and batch (the witness) is enough to detect repeats across batches. The
    # anchor's other runs are already flagged as repeated, so salt them to avoid skew.
    salt = when(~col("is_witness"), F.hash("id", "digest", "start"))
    witness_count = count("*").over(Window.partitionBy("anchor", salt))
    return settle(
        runs.withColumn("witnesses", witness_count)
        .filter("seen_twice OR witnesses > 1")
        .groupBy(struct("id", "digest").alias("key"))
        .agg(collect_set(struct("start", "windows", "anchor")).alias("runs"))
    )


def _split_skewed_buckets(
    pieces: DataFrame, match_length: MatchLength, num_qgrams: int, max_pieces: int
) -> DataFrame:
    """Rebucket the windows of skewed anchors by longer q-grams, preserving all windows."""
    if num_qgrams == 1:
        return pieces
    bucket_sizes = (
        pieces.select("anchor", xxhash64("piece")).distinct().groupBy("anchor").count()
    )
    skewed_anchors = settle(
        bucket_sizes.filter(col("count") > max_pieces).select("anchor")
    )
    if skewed_anchors.isEmpty():
        return pieces
    next_num_qgrams = max(1, num_qgrams // _NARROWING_FACTOR)

    def resplit_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_size(batches):
            *runs, _ = _compute_anchor_runs(
                batch["text"], match_length, next_num_qgrams
            )
            yield from _extract_pieces(batch, *runs, match_length)

    skewed_df = pieces.join(skewed_anchors, "anchor", "left_semi").withColumnRenamed(
        "piece", "text"
    )
    resplit_df = settle(skewed_df.mapInArrow(resplit_pieces, _PIECES_SCHEMA))
    unskewed_df = pieces.join(skewed_anchors, "anchor", "left_anti")
    return union_all(
        [
            unskewed_df,
            _split_skewed_buckets(
                resplit_df, match_length, next_num_qgrams, max_pieces
            ),
        ]
    )


def _compute_anchor_runs(
    texts: pa.Array, match_length: MatchLength, num_qgrams: int
) -> list[np.ndarray]:
    """Find runs of consecutive windows that share an anchor, with `num_qgrams` q-grams per window.

    Returns each run's text index, start offset within that text, window count, anchor, and whether
    the anchor recurs within the run, as it does in periodic text.
    """
    units = match_length.units(texts)
    length = match_length.length
    data, offsets = units.sketch(), units.offsets
    boundaries = np.union1d(offsets, offsets - length + 1)
    chunk_runs = [(*[np.empty(0, np.int64)] * 3, np.empty(0, bool))]
    for offset, chunk in spans(data, length):
        qgram_hashes = hash_windows(chunk, length - num_qgrams + 1).view(np.int64)
        min_hashes, covered = qgram_hashes, 1
        while covered < num_qgrams:
            step = min(covered, num_qgrams - covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step
        is_start = run_start_mask(min_hashes)
        is_start[
            boundaries[
                slice(*np.searchsorted(boundaries, [offset, offset + len(min_hashes)]))
            ]
            - offset
        ] = True
        starts = np.flatnonzero(is_start)
        has_tie = np.logical_or.reduceat(
            (qgram_hashes[num_qgrams - 1 :] == min_hashes) & ~is_start, starts
        )
        chunk_runs.append(
            (
                starts + offset,
                np.diff(starts, append=len(min_hashes)),
                min_hashes[starts],
                has_tie,
            )
        )
    starts, *other_fields = map(np.concatenate, zip(*chunk_runs))
    rows = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = starts + length <= offsets[rows + 1]
    return [
        values[in_bounds] for values in (rows, starts - offsets[rows], *other_fields)
    ]


def _build_location_columns(
    batch: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray, anchors: np.ndarray
) -> dict:
    keys = {name: batch[name].take(rows) for name in ("id", "digest")}
    return keys | {"start": starts.astype(np.int32), "anchor": anchors}


def _extract_pieces(
    batch: pa.RecordBatch,
    rows: np.ndarray,
    starts: np.ndarray,
    window_counts: np.ndarray,
    anchors: np.ndarray,
    match_length: MatchLength,
) -> Iterator[pa.RecordBatch]:
    """Yield the text covered by each run, in text order and in pieces of up to `length` windows."""
    units = match_length.units(batch["text"])
    length = match_length.length
    order = np.lexsort((starts, rows))
    run_idx, piece_idx = expand_ranges(0, -(-window_counts[order] // length))
    run_idx = order[run_idx]
    window_offsets = piece_idx * length
    rows, anchors = rows[run_idx], anchors[run_idx]
    piece_starts = units.offsets[rows] + starts[run_idx] + window_offsets
    sizes = np.minimum(window_counts[run_idx] - window_offsets, length) + length - 1
    piece_starts, piece_ends = units.byte_range(piece_starts, piece_starts + sizes)
    starts = (
        piece_starts
        - flatten_to_bytes(batch["text"])[1][rows]
        + batch["start"].to_numpy()[rows]
    )
    text = memoryview(units.data)
    for chunk in slice_by_budget(piece_ends - piece_starts, _CUT_BYTES):
        pieces = [
            bytes(text[a:b])
            for a, b in zip(piece_starts[chunk].tolist(), piece_ends[chunk].tolist())
        ]
        locations = _build_location_columns(
            batch, rows[chunk], starts[chunk], anchors[chunk]
        )
        yield pa.record_batch(locations | {"piece": pa.array(pieces, pa.binary())})


def _rebatch_by_size(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds a few megabytes of `text`."""
    for batch in batches:
        sizes = np.diff(flatten_to_bytes(batch["text"])[1])
        yield from (batch[rows] for rows in slice_by_budget(sizes, _CUT_BYTES))


def _find_repeats_in_batch(
    batch: pa.RecordBatch, match_length: MatchLength
) -> pa.RecordBatch:
    """Return each piece's byte ranges covered by repeated windows. Buckets must be complete."""
    units = match_length.units(batch["piece"])
    length = match_length.length
    offsets = units.offsets
    is_shared = np.zeros(units.offsets[-1], bool)
    is_shared[find_shared_suffixes(units.symbols(), offsets, length)] = True
    piece_idx, positions = expand_ranges(offsets[:-1], np.diff(offsets) - length + 1)
    is_repeated = is_shared[positions] | (batch["copies"].to_numpy() > 1)[piece_idx]
    piece_idx = piece_idx[is_repeated]
    positions = positions[is_repeated]
    is_start = run_start_mask(piece_idx) | run_start_mask(
        positions - np.arange(len(positions))
    )
    rows = piece_idx[is_start]
    starts, ends = units.byte_range(
        positions[is_start], positions[np.roll(is_start, -1)] + length
    )
    piece_starts = flatten_to_bytes(batch["piece"])[1][rows]
    return pa.record_batch(
        {
            "anchor": batch["anchor"].take(rows),
            "piece_id": batch["piece_id"].take(rows),
            "first": (starts - piece_starts).astype(np.int32),
            "end": (ends - piece_starts).astype(np.int32),
        }
    )


def _merge_spans(found: pa.Scalar) -> list[tuple[int, int]]:
    """Merge the overlapping or adjacent spans of one text."""
    if not found.is_valid:
        return []
    starts, stops = (np.sort(bounds.to_numpy()) for bounds in found.values.flatten())
    is_start = np.append(True, starts[1:] > stops[:-1])
    return list(zip(starts[is_start].tolist(), stops[np.roll(is_start, -1)].tolist()))


def _expand_to_word_boundaries(
    text: bytes, ranges: list[tuple[int, int]]
) -> list[tuple[int, int]]:
    reversed_text, size = text[::-1], len(text)
    return [
        (
            size - _LETTERS.match(reversed_text, size - start).end(),
            _LETTERS.match(text, stop).end(),
        )
        for start, stop in ranges
    ]


def _iter_uncovered_parts(
    text: bytes, ranges: list[tuple[int, int]]
) -> Iterator[bytes]:
    """Yield the parts of `text` not covered by any of `ranges`. Ranges may overlap."""
    position = 0
    for start, stop in sorted(ranges):
        yield text[position:start]
        position = max(position, stop)
    yield text[position:]
