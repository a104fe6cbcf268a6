"""Remove duplicate substrings using a sparse suffix tree partitioned by prefix.

Each window of words is anchored at its minimizer, the short n-gram with the lowest hash. Identical
windows get identical anchors, so only about one suffix in thirteen has to be indexed. The
construction follows ERa (Mansour et al., 2011):

1. Count the prefixes of the anchored suffixes, and extend any prefix with too many windows until
   its groups fit in a task's memory. A prefix that occurs once is a leaf and needs no subtree.
2. Shuffle the remaining suffixes to their groups, with only the words that their windows span.
3. Sort each group's suffixes into a subtree. Leaves under a deep internal node match to the right
   up to that depth, and those whose left context also matches share a full repeated window.
   Overlapping repeats are merged into maximal spans, which are removed from the text.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, struct, when, xxhash64

from shelfcast.llm.common.arrays import to_list_array, concat_ranges, runs, sums
from shelfcast.llm.common.batches import (
    ColumnBatch,
    iter_group_chunks,
    map_batches,
    as_numpy,
    make_text_udf,
    iter_text_chunks,
    sanitize_text,
)
from shelfcast.llm.common.tables import get_shuffle_partitions, make_temp_column_names
from shelfcast.llm.common.words import Words, hash_ngrams, concat_texts, to_utf8_bytes
from shelfcast.session import materialize, enable_skew_split

WINDOW_WORDS = 35
GROUP_WINDOWS = 100_000
# Cap on frequent prefixes per prefix length. The group size is raised if needed to stay within it.
MAX_FREQUENT_PREFIXES = 1 << 22

LEAVES_SCHEMA = (
    "group long, id long, print long, start int, windows int, lead int, text binary"
)
RESULT_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"

_POSITION_MASK = np.uint64((1 << 32) - 1)


@dataclass(frozen=True)
class PrefixTrie:
    """The top levels of the suffix tree: the frequent prefixes at each length counted so far."""

    window: int
    crowded: tuple[pd.Index, ...] = ()

    @property
    def lengths(self) -> list[int]:
        """Return the successive prefix lengths, in words."""
        return sorted({max(1, self.window * sevenths // 7) for sevenths in (2, 4, 7)})


class Windows:
    """The sliding windows of a chunk of texts, indexed by first word, with anchors and prefixes.

    A prefix is extended from the anchor to the end of the window, then backwards to its start.
    `open` flags the windows whose prefix was too frequent at every length the trie has counted.
    """

    def __init__(self, texts: pa.Array, trie: PrefixTrie):
        self.words = Words.of(texts)
        word_hashes, (min_length, *longer_lengths) = self.words.prints(), trie.lengths
        window_counts = np.maximum(self.words.counts - trie.window + 1, 0)
        self.starts = concat_ranges(self.words.bounds[:-1], window_counts)

        ngram_hashes = hash_ngrams(word_hashes, min_length)
        rolling_min = (ngram_hashes & ~_POSITION_MASK) | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        ngrams_per_window = trie.window - min_length + 1
        width = 1
        while step := min(width, ngrams_per_window - width):
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        self.anchors = (rolling_min[self.starts] & _POSITION_MASK).view(np.int64)

        self.prefixes = ngram_hashes[self.anchors].view(np.int64)
        self.open = np.ones(len(self.starts), bool)
        for frequent_prefixes, length in zip(trie.crowded, [*longer_lengths, None]):
            self.open[self.open] = (
                frequent_prefixes.get_indexer(self.prefixes[self.open]) >= 0
            )
            if length and self.open.any():
                prefix_starts = np.minimum(
                    self.anchors, self.starts + trie.window - length
                )[self.open]
                self.prefixes[self.open] = hash_ngrams(word_hashes, length)[
                    prefix_starts
                ].view(np.int64)

    def leaves(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of each selected run of windows sharing an anchor and prefix."""
        run_starts, run_sizes = runs(self.anchors, self.prefixes)
        return run_starts[mask[run_starts]], run_sizes[mask[run_starts]]

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each word position to its text index and its word offset within that text."""
        text_idx = np.searchsorted(self.words.bounds, positions, "right") - 1
        return text_idx, positions - self.words.bounds[text_idx]


def remove_duplicate_substrings(
    docs: DataFrame, window: int = WINDOW_WORDS, group_windows: int = GROUP_WINDOWS
) -> DataFrame:
    """Remove every word covered by a repeated window from `text`, keeping all rows.

    Words are split on ASCII whitespace and compared exactly. A window is `window` consecutive
    words of one text, and it is repeated if the same sequence starts at any other position, in the
    same text or another. All occurrences are removed. Adds `n_words`, `n_removed` and the `removed`
    spans as word offsets with exclusive ends. Whitespace between the remaining words is preserved.

    Null text stays null and has zero words. Duplicate rows count as repeats of each other, and
    `doc_id` may be null or non-unique. Existing columns with the output names are overwritten, and
    empty input gives empty output. Each subtree holds at most about `group_windows` windows.
    """
    text_hash_col, right_id_col, right_hash_col, matches_col = make_temp_column_names(
        "print", "id", "print", "found"
    )
    texts = docs.select(
        col("doc_id").cast("long").alias("id"),
        xxhash64("text").alias("print"),
        sanitize_text().alias("text"),
    )
    hashed_docs = docs.withColumn(text_hash_col, xxhash64("text"))

    def join_to_docs(matches: DataFrame, columns: list[str], how: str) -> DataFrame:
        grouped = matches.groupBy("id", "print").agg(collect_set(struct(*columns)))
        same_id = col("doc_id").eqNullSafe(col(right_id_col))
        same_text = col(text_hash_col) == col(right_hash_col)
        return hashed_docs.join(
            grouped.toDF(right_id_col, right_hash_col, matches_col),
            same_id & same_text,
            how,
        )

    trie, shared_prefixes = _partition_suffixes(
        texts.select("text"), window, group_windows
    )
    schema = "id long, print long, anchor int, prefix long"
    anchors = map_batches(texts, partial(_list_anchors, trie), schema)
    candidates = join_to_docs(
        anchors.join(enable_skew_split(shared_prefixes), "prefix", "semi"),
        ["anchor"],
        "inner",
    )
    candidates = candidates.select(
        col("doc_id").cast("long"),
        text_hash_col,
        sanitize_text(),
        col(matches_col)["anchor"],
    ).toDF("id", "print", "text", "anchors")
    leaves = map_batches(candidates, partial(_extract_leaves, trie), LEAVES_SCHEMA)
    groups = leaves.repartition(
        get_shuffle_partitions(docs), "group"
    ).sortWithinPartitions("group")
    schema = "id long, print long, start int, end int"
    repeats = map_batches(groups, partial(_find_repeated_spans, window), schema)

    output_cols = make_text_udf(_remove_repeated_spans, RESULT_SCHEMA)(
        sanitize_text(), matches_col
    )
    output_cols["text"] = when(col("text").isNotNull(), output_cols["text"])
    cleaned = join_to_docs(repeats, ["start", "end"], "left").withColumns(output_cols)
    return cleaned.drop(text_hash_col, right_id_col, right_hash_col, matches_col)


def _partition_suffixes(
    texts: DataFrame, window: int, group_windows: int
) -> tuple[PrefixTrie, DataFrame]:
    """Return the frequent-prefix trie and the minimum-length prefixes shared by multiple suffixes."""

    def count_prefixes(trie: PrefixTrie) -> DataFrame:
        leaves = map_batches(
            texts, partial(_list_prefixes, trie), "prefix long, windows long"
        )
        aggregates = count("*").alias("leaves"), F.sum("windows").alias("windows")
        return leaves.groupBy("prefix").agg(*aggregates).where("leaves > 1")

    trie = PrefixTrie(window)
    counts = shared_prefixes = materialize(count_prefixes(trie))
    total_windows = shared_prefixes.agg(F.sum("windows")).first()[0] or 0
    windows_per_partition = max(total_windows // get_shuffle_partitions(texts), 1000)
    max_group_size = max(
        min(group_windows, windows_per_partition),
        total_windows // MAX_FREQUENT_PREFIXES,
    )
    for _ in trie.lengths:
        frequent_prefixes = (
            counts.where(col("windows") > max_group_size)
            .select("prefix")
            .toArrow()["prefix"]
        )
        trie = replace(
            trie, crowded=(*trie.crowded, pd.Index(frequent_prefixes.to_numpy()))
        )
        if not len(frequent_prefixes):
            break
        counts = count_prefixes(trie)
    return trie, shared_prefixes.select("prefix")


def _list_prefixes(
    trie: PrefixTrie, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    for chunk in iter_text_chunks(batches):
        windows = Windows(chunk["text"], trie)
        run_starts, run_sizes = windows.leaves(windows.open)
        yield {"prefix": windows.prefixes[run_starts], "windows": run_sizes}


def _list_anchors(
    trie: PrefixTrie, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    for chunk in iter_text_chunks(batches):
        windows = Windows(chunk["text"], PrefixTrie(trie.window))
        run_starts, _ = windows.leaves(windows.open)
        text_idx, anchor = windows.locate(windows.anchors[run_starts])
        yield _take_row_keys(chunk, text_idx) | {
            "anchor": anchor,
            "prefix": windows.prefixes[run_starts],
        }


def _extract_leaves(
    trie: PrefixTrie, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    """Yield each candidate suffix with the text of its windows and its anchor's word offset."""
    for chunk in iter_text_chunks(batches):
        windows = Windows(chunk["text"], trie)
        words, anchors = windows.words, chunk["anchors"]
        is_candidate = np.zeros(len(words.starts), bool)
        base_offsets = np.repeat(words.bounds[:-1], as_numpy(anchors.value_lengths()))
        is_candidate[base_offsets + as_numpy(anchors.flatten())] = True
        run_starts, run_sizes = windows.leaves(is_candidate[windows.anchors])
        starts = windows.starts[run_starts]
        text_idx, start = windows.locate(starts)
        # A prefix that is still too frequent at full window length is a known repeat. Its leaves
        # need no text and no common group, so a salted key spreads them across partitions.
        is_known_repeat = windows.open[run_starts]
        spans = zip(
            words.starts[starts],
            words.ends[starts + run_sizes + trie.window - 2],
            is_known_repeat,
        )
        salted_key = (
            as_numpy(chunk["print"])[text_idx]
            + as_numpy(chunk["id"].fill_null(0))[text_idx]
            + start
        )
        yield _take_row_keys(chunk, text_idx) | {
            "group": np.where(
                is_known_repeat, salted_key, windows.prefixes[run_starts]
            ),
            "start": start,
            "windows": run_sizes,
            "lead": windows.anchors[run_starts] - starts,
            "text": [
                None if is_known else words.data[left:right]
                for left, right, is_known in spans
            ],
        }


def _find_repeated_spans(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    """For each leaf with repeated windows, yield the word span that they cover."""
    for chunk in iter_group_chunks(batches, "group"):
        anchor_offsets = as_numpy(chunk["lead"])
        is_known_repeat = as_numpy(chunk["text"].is_null())
        is_repeated = _find_repeated_windows(
            Words.of(chunk["text"]), anchor_offsets, window
        )
        is_repeated[is_known_repeat, anchor_offsets[is_known_repeat]] = True
        leaf_idx = np.flatnonzero(is_repeated.any(axis=1))
        anchor = (as_numpy(chunk["start"]) + anchor_offsets)[leaf_idx]
        is_repeated = is_repeated[leaf_idx]
        yield _take_row_keys(chunk, leaf_idx) | {
            "start": anchor
            - (is_repeated.shape[1] - 1 - is_repeated[:, ::-1].argmax(axis=1)),
            "end": anchor - is_repeated.argmax(axis=1) + window,
        }


def _find_repeated_windows(
    words: Words, anchor_offsets: np.ndarray, window: int
) -> np.ndarray:
    """Return a mask where [i, j] is true if the window j words before leaf i's anchor is repeated.

    Subtrees are stored as sorted leaves plus the longest common prefix (LCP) length of adjacent
    leaves, so the nodes at a given depth are the runs of leaves whose LCP is at least that depth.
    """
    word_ids = np.append(
        as_numpy(words.spelled().dictionary_encode().indices) + 1, 0
    ).astype(np.int64)
    max_offset = int(anchor_offsets.max())
    positions = (words.bounds[:-1] + anchor_offsets)[:, None] + np.arange(
        -max_offset, window
    )
    in_bounds = (positions >= words.bounds[:-1, None]) & (
        positions < words.bounds[1:, None]
    )
    context = word_ids[np.where(in_bounds, positions, -1)]
    order = np.argsort(
        context[:, max_offset:].astype(">u4").view(f"S{4 * window}").ravel()
    )
    context = context[order]
    matches_prev = (context[1:, max_offset:] == context[:-1, max_offset:]) & (
        context[1:, max_offset:] > 0
    )
    lcp = np.append(0, np.logical_and.accumulate(matches_prev, axis=1).sum(axis=1))

    is_repeated = np.zeros((len(anchor_offsets), max_offset + 1), bool)
    left_context = np.zeros(len(anchor_offsets), np.int64)
    for offset in range(max_offset + 1):
        left_context, _ = pd.factorize(
            left_context * len(word_ids) + context[:, max_offset - offset]
        )
        node_ids = np.cumsum(lcp < window - offset)
        valid_idx = np.flatnonzero(context[:, max_offset - offset] > 0)
        window_ids, _ = pd.factorize(
            node_ids[valid_idx] * len(anchor_offsets) + left_context[valid_idx]
        )
        is_repeated[order[valid_idx], offset] = np.bincount(window_ids)[window_ids] > 1
    return is_repeated


def _remove_repeated_spans(texts: pa.Array, repeats: pa.Array) -> ColumnBatch:
    data, offsets = concat_texts(to_utf8_bytes(texts))
    words = Words.within(data, offsets)
    spans = repeats.flatten()
    base_offsets = np.repeat(
        words.bounds[:-1], as_numpy(pc.list_value_length(repeats).fill_null(0))
    )
    start_counts, end_counts = (
        np.bincount(
            base_offsets + as_numpy(spans.field(field_name)),
            minlength=len(words.starts) + 1,
        )
        for field_name in ("start", "end")
    )
    is_covered = np.cumsum(start_counts - end_counts)[:-1] > 0
    text_idx = words.texts()
    run_starts, run_sizes = runs(is_covered, text_idx)
    run_starts, run_ends = (
        run_starts[is_covered[run_starts]],
        (run_starts + run_sizes)[is_covered[run_starts]],
    )
    text_idx = text_idx[run_starts]

    kept_parts = [[] for _ in range(len(texts))]
    cursors = offsets[:-1].tolist()
    for row, first, end in zip(
        text_idx.tolist(), run_starts.tolist(), run_ends.tolist()
    ):
        kept_parts[row].append(data[cursors[row] : words.starts[first]])
        cursors[row] = (
            words.starts[end] if end < words.bounds[row + 1] else offsets[row + 1]
        )
    removed_spans = pa.StructArray.from_arrays(
        [run_starts - words.bounds[text_idx], run_ends - words.bounds[text_idx]],
        ["start", "end"],
    )
    return {
        "text": [
            b"".join([*parts, data[start : end - 1]])
            for parts, start, end in zip(kept_parts, cursors, offsets[1:])
        ],
        "n_words": words.counts,
        "n_removed": sums(is_covered, words.bounds),
        "removed": to_list_array(
            removed_spans, np.bincount(text_idx, minlength=len(texts))
        ),
    }


def _take_row_keys(chunk: pa.RecordBatch, indices: np.ndarray) -> ColumnBatch:
    return {"id": chunk["id"].take(indices), "print": chunk["print"].take(indices)}
