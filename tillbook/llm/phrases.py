"""Collocation mining based on exact n-gram counts over the whole corpus.

The texts are tokenized once, into dictionary-encoded chunks. Words are ranked by frequency, and
pairs of adjacent ranks are counted in `pair_tiles`. The frequent pairs are then ranked and replace
the words. Two adjacent bigrams overlap to form a trigram, and two trigrams a 4-gram, so the same
steps count every length. Infrequent items are pruned and leave gaps, so the chunks shrink.

Ranks of the most frequent items are broadcast, up to a fixed limit. The rest are resolved by a join.
"""

import re
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    floor,
    get,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    size,
    sqrt,
    struct,
    transform,
)

from tillbook.llm import pair_tiles
from tillbook.llm.arrays import run_start_mask, flatten_to_bytes, split_words
from tillbook.llm.pair_tiles import (
    RankSequence,
    encode_by_rank,
    packed,
    unpack_integers,
)
from tillbook.llm.tables import (
    settle,
    materialize_wide_rows,
    limit_arrow_batch_bytes,
    to_utf8_bytes,
)
from tillbook.operators.frames import join_summary, union_all
from tillbook.operators.ordering import (
    with_ordered_columns,
    group_aggregate,
    row_number,
    running_sum,
    top_k,
)
from tillbook.session import temporary_stages

UNKNOWN_LANGUAGE = "und"

_SEGMENT_DELIMITERS = b".,;:!?\n\v\f\r"
_SEGMENT_DELIMITER_PATTERN = re.compile(b"[" + _SEGMENT_DELIMITERS + b"]")
_LETTER, _SPACE, _STOP = range(3)
_BYTE_CLASSES = bytes(
    _STOP if b in _SEGMENT_DELIMITERS else _SPACE * (b in b" \t") for b in range(256)
)
_SCORE_SCALE = 2_000_000
_MAX_BANDS, _MAX_SHARED_KEY_BYTES = 2**15, 64

_Chunk = dict[str, pa.Scalar]
# Returns a chunk's distinct keys and the 1-based key index at each position (0 marks a gap).
_EntryExtractor = Callable[[_Chunk], tuple[dict, np.ndarray]]


class PartitionSizes(NamedTuple):
    """Partitioning settings. They never affect the result.

    A chunk holds about `chunk_bytes` of text and a tile about `tile_pairs` occurrences. Tiles of up
    to `dense_cells` cells are counted in a dense array. At most `shared_ranks` ranks are broadcast.
    """

    chunk_bytes: int = 2**21
    tile_pairs: int = 2**20
    dense_cells: int = pair_tiles.MAX_DENSE_CELLS
    shared_ranks: int = 2**19


class _Ranking(NamedTuple):
    """Ranked frequent items, their key columns, the band boundaries and the subset to broadcast."""

    items: DataFrame
    keys: list[str]
    edges: np.ndarray
    shared: pa.Table


def mine_phrases(
    documents: DataFrame,
    min_count: int = 30,
    max_words: int = 4,
    subsumption_percent: int = 80,
    limit: int | None = 2000,
    sizes: PartitionSizes = PartitionSizes(),
) -> DataFrame:
    """Return the top `limit` phrases per language in `documents` (text, lang), or all if None.

    Texts are ASCII-lowercased, split into segments at `.,;:!?` and line breaks, and tokenized at
    spaces and tabs. A phrase is 2 to `max_words` words within one segment. Its count `a` includes
    overlaps and is at least `min_count`. When it is split in two, the parts occur `l` and `r` times,
    and `score` is their Dice coefficient in millionths, rounded down. The lowest-scoring split is
    used, the earliest on a tie. A phrase is dropped if a longer one accounts for at least
    `subsumption_percent` of its occurrences. `rank` orders by score and `a` descending, then by the
    phrase's bytes. `n` is the language's total word count. All arithmetic is exact.

    Null text is treated as empty and null lang as `und`. Duplicate rows are each counted, and texts
    are never truncated. Other columns are ignored, and empty input returns no rows.
    """
    if max_words < 2 or min_count < 1:
        raise ValueError("max_words must be at least 2 and min_count at least 1")
    spark = documents.sparkSession
    with temporary_stages(spark, keep_last=True), limit_arrow_batch_bytes(spark):
        chunks = _build_word_chunks(documents, sizes.chunk_bytes)
        grouped_words = chunks.select(inline("words")).groupBy("lang", "word")
        word_counts = materialize_wide_rows(
            grouped_words.agg(F.sum("count").alias("count"))
        )
        frequent, extract_entries, levels = (
            word_counts.filter(col("count") >= min_count),
            _extract_word_entries,
            [],
        )
        for _ in range(1, max_words):
            ranking = _rank_frequent_items(frequent, sizes)
            levels.append(ranking.items)
            chunks, extract_entries = (
                _recode_chunks(chunks, extract_entries, ranking),
                _extract_pair_entries,
            )
            frequent = _count_frequent_pairs(
                chunks, ranking.edges, min_count, sizes.dense_cells
            )
        levels.append(frequent.withColumn("rank", lit(None).cast("bigint")))

        scored = settle(_score_phrases(levels, subsumption_percent))
        top_phrases = top_k(
            scored, ["lang"], [desc("score"), desc("a"), "phrase"], limit
        )
        totals = word_counts.groupBy("lang").agg(F.sum("count").alias("n"))
        rank = col("position").cast("bigint").alias("rank")
        output_cols = ("lang", rank, "phrase", "a", "l", "r", "n", "score")
        return settle(join_summary(top_phrases, totals, ["lang"]).select(*output_cols))


def _build_word_chunks(documents: DataFrame, chunk_bytes: int) -> DataFrame:
    """Split the corpus into chunks, each with an id, its distinct `words` and their sequence."""

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (data, offsets), start = flatten_to_bytes(batch["text"]), 0
            languages = batch["lang"].dictionary_encode()
            target_bytes = -(-len(data) // max(round(len(data) / chunk_bytes), 1))
            while start < len(data):
                # End each chunk at a text or segment boundary so that no phrase spans two chunks.
                min_end = min(start + target_bytes, len(data))
                end = int(offsets[np.searchsorted(offsets, min_end)])
                end = (
                    match.end()
                    if (
                        match := _SEGMENT_DELIMITER_PATTERN.search(
                            data.data, min_end, end
                        )
                    )
                    else end
                )
                yield _encode_chunk(
                    data[start:end], np.clip(offsets, start, end) - start, languages
                )
                start = end

    lang = coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE))
    schema = "words array<struct<lang: string, word: binary, count: int>>, codes binary"
    texts = documents.select(lang.alias("lang"), to_utf8_bytes("text").alias("text"))
    chunks = texts.mapInArrow(tokenize_batches, schema)
    # Materialize so that the generated chunk ids stay stable.
    return materialize_wide_rows(
        chunks.withColumn("chunk", monotonically_increasing_id())
    )


def _encode_chunk(
    data: np.ndarray, offsets: np.ndarray, languages: pa.Array
) -> pa.RecordBatch:
    text = data.tobytes().lower()
    data, byte_classes = (
        np.frombuffer(buffer, np.uint8)
        for buffer in (text, text.translate(_BYTE_CLASSES))
    )
    text_ids, starts, words = split_words(data, offsets, byte_classes == _LETTER)
    segment_ids = text_ids + np.searchsorted(
        np.flatnonzero(byte_classes == _STOP), starts
    )
    lang_ids = languages.indices.to_numpy().astype(np.int64)[text_ids]
    lang_word_keys = pa.array(
        lang_ids << 32 | words.indices.to_numpy()
    ).dictionary_encode()
    codes = lang_word_keys.indices.to_numpy()
    keys = lang_word_keys.dictionary.to_numpy()
    vocabulary = pa.record_batch(
        {
            "lang": languages.dictionary.take(keys >> 32),
            "word": words.dictionary.take(keys & 0xFFFFFFFF).cast(pa.binary()),
            "count": np.bincount(codes).astype(np.int32),
        }
    )
    word_list = pa.ListArray.from_arrays([0, len(keys)], vocabulary.to_struct_array())
    sequence = np.insert(codes + 1, np.flatnonzero(run_start_mask(segment_ids)), 0)
    return pa.record_batch({"words": word_list, "codes": [packed(sequence)]})


def _rank_frequent_items(frequent: DataFrame, sizes: PartitionSizes) -> _Ranking:
    """Rank items from 1 by descending count and split them into bands of similar total count."""
    keys = [name for name in frequent.columns if name != "count"]
    window_cols = {
        "rank": row_number(),
        "so_far": running_sum("count"),
        "all": group_aggregate(F.sum, "count"),
    }
    num_bands = least(ceil(sqrt(col("all") / sizes.tile_pairs)), lit(_MAX_BANDS))
    key_bytes = sum(octet_length(col(name).cast("string")) for name in keys)
    is_broadcast = (col("rank") <= sizes.shared_ranks) & (
        key_bytes <= _MAX_SHARED_KEY_BYTES
    )
    items = settle(
        with_ordered_columns(
            frequent, [], [desc("count"), *keys], **window_cols
        ).select(
            *frequent.columns,
            "rank",
            floor((col("so_far") - col("count")) / col("all") * num_bands).alias(
                "band"
            ),
            is_broadcast.alias("is_shared"),
        )
    )
    band_ends = sorted(
        row[1] + 1 for row in items.groupBy("band").agg(F.max("rank")).collect()
    )
    broadcast_table = items.filter("is_shared").select(*keys, "rank").toArrow()
    return _Ranking(
        items, keys, np.array([1, *band_ends]), broadcast_table.combine_chunks()
    )


def _extract_word_entries(chunk: _Chunk) -> tuple[dict, np.ndarray]:
    lang, word, _ = chunk["words"].values.flatten()
    return {"lang": lang, "word": word}, unpack_integers(chunk["codes"], np.int32)


def _extract_pair_entries(chunk: _Chunk) -> tuple[dict, np.ndarray]:
    left, right, entries = _unpack_sequence(chunk).as_pairs()
    return {"left": left, "right": right}, entries


def _unpack_sequence(chunk: _Chunk) -> RankSequence:
    return RankSequence(
        unpack_integers(chunk["ranks"], np.int64),
        unpack_integers(chunk["codes"], np.int32),
    )


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Chunk]:
    for batch in batches:
        yield from (dict(zip(batch.column_names, row)) for row in zip(*batch.columns))


def _recode_chunks(
    chunks: DataFrame, extract_entries: _EntryExtractor, ranking: _Ranking
) -> DataFrame:
    """Re-encode each chunk as a sequence of word or pair ranks, dropping chunks that end up empty."""
    broadcast_ranks = chunks.sparkSession.sparkContext.broadcast(ranking.shared)
    keys = ranking.keys

    def join_broadcast_ranks(chunk: _Chunk, how: str) -> tuple[pa.Table, np.ndarray]:
        distinct_keys, entries = extract_entries(chunk)
        entry_ids = np.arange(1, len(distinct_keys[keys[0]]) + 1, dtype=np.int32)
        key_table = pa.table({**distinct_keys, "entry": entry_ids})
        return (
            key_table.join(
                broadcast_ranks.value, keys, join_type=how, use_threads=False
            ),
            entries,
        )

    def find_unmatched_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches):
            unmatched, _ = join_broadcast_ranks(chunk, "left anti")
            chunk_ids = pa.repeat(chunk["chunk"], len(unmatched))
            yield from unmatched.append_column("chunk", chunk_ids).to_batches()

    def recode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches):
            matched, entries = join_broadcast_ranks(chunk, "inner")
            entry_ranks = [(matched["entry"], matched["rank"])]
            if "joined" in chunk and chunk["joined"].is_valid:
                entry_ranks.append(chunk["joined"].values.flatten())
            ranks, codes = map(
                packed, encode_by_rank(entries, *map(np.concatenate, zip(*entry_ranks)))
            )
            if codes:
                row = {"chunk": chunk["chunk"], "ranks": ranks, "codes": codes}
                yield pa.RecordBatch.from_pylist([row])

    if len(ranking.shared) < ranking.edges[-1] - 1:
        schema = ranking.items.selectExpr(
            *keys, "0 AS entry", "0L AS chunk"
        ).schema.toNullable()
        joined_ranks = materialize_wide_rows(
            chunks.mapInArrow(find_unmatched_keys, schema)
            .join(ranking.items.filter("NOT is_shared"), keys)
            .groupBy("chunk")
            .agg(collect_list(struct("entry", "rank")).alias("joined"))
        )
        chunks = chunks.join(joined_ranks, "chunk", "left")
    recoded = materialize_wide_rows(
        chunks.mapInArrow(recode, "chunk bigint, ranks binary, codes binary")
    )
    broadcast_ranks.destroy()
    return recoded


def _count_frequent_pairs(
    chunks: DataFrame, edges: np.ndarray, min_count: int, dense_cells: int
) -> DataFrame:
    def to_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pair_tiles.build_tile_fragments(_unpack_sequence(chunk), edges)
            for chunk in _iter_chunks(batches)
        )

    aggregate_tiles = partial(
        pair_tiles.frequent_pairs,
        edges=edges,
        min_count=min_count,
        dense_cells=dense_cells,
    )
    return materialize_wide_rows(
        chunks.mapInArrow(to_tiles, pair_tiles.FRAGMENTS_SCHEMA)
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(aggregate_tiles, pair_tiles.PAIR_COUNTS_SCHEMA)
    )


def _score_phrases(levels: list[DataFrame], subsumption_percent: int) -> DataFrame:
    """Decode and score the phrases in all `levels`. The first level holds the single words.

    A phrase's `left` is the phrase without its last word, and `right` without its first. They supply
    the counts of all its prefixes (`beginnings`) and suffixes (`endings`). Checking the next level
    is enough for subsumption: if any longer phrase subsumes it, so does one just a word longer.
    """
    col_names = ("rank", "lang", "words", "beginnings", "endings")
    count_array = array("count")
    retained_dfs = []
    unigram = array(col("word").cast("string"))
    decoded = (
        levels[0]
        .select("rank", "lang", unigram, count_array, count_array)
        .toDF(*col_names)
    )
    for phrases, next_level in zip(levels[1:], [*levels[2:], None]):
        left_df = decoded.selectExpr("rank AS left", "lang", "words", "beginnings")
        right_df = decoded.selectExpr(
            "rank AS right", "slice(words, -1, 1) AS last", "endings"
        )
        extended_cols = (
            concat("words", "last"),
            concat("beginnings", count_array),
            concat(count_array, "endings"),
        )
        joined = phrases.join(left_df, "left").join(right_df, "right")
        decoded = retained = joined.select("rank", "lang", *extended_cols).toDF(
            *col_names
        )
        if next_level is not None:
            decoded = settle(decoded)
            subphrases = next_level.select(
                explode(array("left", "right")).alias("rank"), "count"
            )
            max_extension_counts = subphrases.groupBy("rank").agg(
                F.max("count").alias("held")
            )
            is_subsumed = 100 * _to_decimal(
                col("held")
            ) >= subsumption_percent * _to_decimal(_occurrence_count())
            retained = decoded.join(max_extension_counts, "rank", "left").filter(
                ~is_subsumed.eqNullSafe(True)
            )
        retained_dfs.append(retained)

    def score_split(position: Column) -> Column:
        left_count = get("beginnings", position - 1)
        right_count = get("endings", position)
        score = call_function(
            "div",
            _to_decimal(_occurrence_count()) * _SCORE_SCALE,
            _to_decimal(left_count) + right_count,
        )
        return struct(
            score.alias("score"),
            position.alias("k"),
            left_count.alias("l"),
            right_count.alias("r"),
        )

    split_scores = transform(F.sequence(lit(1), size("words") - 1), score_split)
    return (
        union_all(retained_dfs)
        .select(
            "lang",
            array_join("words", " "),
            _occurrence_count(),
            array_min(split_scores),
        )
        .toDF("lang", "phrase", "a", "weakest")
        .select("lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score")
    )


def _occurrence_count() -> Column:
    return col("endings")[0]


def _to_decimal(count: Column) -> Column:
    return count.cast("decimal(20,0)")
