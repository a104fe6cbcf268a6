"""Find benchmark text in a training corpus with suffix arrays over the training words.

Each task splits its documents into shards and builds a suffix array per shard. Every suffix of
every benchmark item is then binary-searched in it, one word at a time, which gives its longest
exact match and all positions where a full window matches. The corpus is never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    greatest,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from shelfcast.llm.common.arrays import (
    to_list_array,
    parent_indices,
    concat_ranges,
    runs,
)
from shelfcast.llm.common.batches import (
    MEGABYTE,
    ColumnBatch,
    map_batches,
    as_numpy,
    make_text_udf,
    iter_text_chunks,
    sanitize_text,
)
from shelfcast.llm.common.tables import make_temp_column_names
from shelfcast.llm.common.words import ALPHANUMERIC, Words
from shelfcast.session import materialize

WINDOW_WORDS = 10
SHARD_BYTES = 4 * MEGABYTE
BLOCK_BYTES = 8 * MEGABYTE
# Sentinel code that terminates an item or document. Also used for out-of-vocabulary words.
SEPARATOR = -1

FINDINGS_SCHEMA = """
    n_words long, longest_match long,
    passages array<struct<start: long, end: long, item_id: string>>"""


@dataclass(frozen=True)
class Coded:
    """Texts encoded as vocabulary indices, with a separator after each text."""

    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, words: Words, vocabulary: pa.Array) -> "Coded":
        codes = as_numpy(pc.index_in(words.spelled(), vocabulary).fill_null(SEPARATOR))
        bounds = words.bounds + np.arange(len(words.bounds))
        return cls(np.insert(codes, words.bounds[1:], SEPARATOR), bounds)

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each position to its text index and its word offset within that text."""
        text_idx = np.searchsorted(self.bounds, positions, "right") - 1
        return text_idx, positions - self.bounds[text_idx]


class BenchmarkBlock:
    """A block of benchmark items, tokenized and encoded for suffix array search."""

    def __init__(self, table: pa.Table):
        words = _tokenize_words(table["text"].combine_chunks())
        self.ids = table["item_id"].combine_chunks()
        self.vocabulary = pc.unique(words.spelled())
        self.coded = Coded.of(words, self.vocabulary)
        self.lengths = words.counts


class SuffixArray:
    """The suffixes of a shard in sorted order. Each suffix ends at the next separator."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.suffixes = np.flatnonzero(codes != SEPARATOR)
        # Prefix doubling. Separators get unique ranks below all words, so they break every tie.
        size = len(codes)
        rank = np.where(
            codes == SEPARATOR, np.arange(size), size + codes.astype(np.int64)
        )
        radix = max(2 * size, int(rank.max()) + 1)
        tied, depth = np.arange(len(self.suffixes)), 1
        while len(tied):
            starts = self.suffixes[tied]
            keys = rank[starts] * radix + rank[starts + depth]
            order = np.argsort(keys)
            self.suffixes[tied] = starts = starts[order]
            run_starts, run_lengths = runs(keys[order])
            rank[starts] = size + np.repeat(tied[run_starts], run_lengths)
            tied = tied[np.repeat(run_lengths > 1, run_lengths)]
            depth = 2 * depth

    def search(
        self, query: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each depth in words, the query suffixes still matching, and their match ranges."""
        starts = np.flatnonzero(query != SEPARATOR)
        first_codes = self.codes[self.suffixes]
        low, high = (
            np.searchsorted(first_codes, query[starts], side)
            for side in ("left", "right")
        )
        depth = 1
        while (has_match := low < high).any():
            starts, low, high = starts[has_match], low[has_match], high[has_match]
            yield depth, starts, low, high
            targets = query[starts + depth]
            high = np.where(targets == SEPARATOR, low, high)
            low = self._first_at_least(targets, depth, low, high)
            high = self._first_at_least(targets + 1, depth, low, high)
            depth += 1

    def _first_at_least(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            mid = (low[active] + high[active]) // 2
            is_less = self.codes[self.suffixes[mid] + depth] < targets[active]
            low[active[is_less]] = mid[is_less] + 1
            high[active[~is_less]] = mid[~is_less]
            active = active[low[active] < high[active]]
        return low


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add `n_words`, the `passages` shared with the benchmark, and `longest_match` to every row.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. A window is any
    `window` consecutive words of an item, or the entire item if it is shorter. A passage (`start`,
    `end`, `item_id`) is a maximal span of words, end exclusive, covered by the windows of one item.
    `longest_match` is the length in words of the longest exact match that starts with a window.

    A null or empty text has no words, and such an item matches nothing. A null `item_id` is
    reported as the empty string, and duplicate items count once. Duplicate documents get identical
    results, existing columns with the output names are overwritten, and either table may be empty.

    The benchmark's size is computed first, and it is sent to the tasks in blocks of about
    `block_bytes`. Each additional block costs one more pass over the corpus.
    """
    (findings_col,) = make_temp_column_names("findings")
    findings_df = _add_findings(docs, benchmark, window, block_bytes, findings_col)
    fields = findings_df.schema[findings_col].dataType.names
    return findings_df.withColumns(
        {field: col(findings_col)[field] for field in fields}
    ).drop(findings_col)


def remove_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows, unchanged, in which `find_contamination` finds no passage."""
    (findings_col,) = make_temp_column_names("findings")
    findings_df = _add_findings(docs, benchmark, window, block_bytes, findings_col)
    return findings_df.filter(F.size(col(findings_col)["passages"]) == 0).drop(
        findings_col
    )


def find_longest_matches(
    docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Find the longest exact match in the corpus for each suffix of each benchmark item.

    Returns `item_id`, `item_start`, `length`, and one match location as `doc_id` and `start`.
    Offsets and lengths are in words. Suffixes whose first word is not in the corpus are omitted.
    """
    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    schema = "item_id string, item_start long, length long, doc_id long, start long"
    shard_matches = [
        map_batches(texts, partial(_find_longest_in_shards, items), schema)
        for items in _iter_benchmark_blocks(benchmark, block_bytes)
    ]
    best_match = F.max(struct("length", "doc_id", "start")).alias("best")
    matches = (
        reduce(DataFrame.union, shard_matches)
        .groupBy("item_id", "item_start")
        .agg(best_match)
    )
    return matches.select("item_id", "item_start", "best.*")


def count_covered_words(passages: Column | str) -> Column:
    """Count the words covered by at least one passage."""

    def merge_passage(acc: Column, passage: Column) -> Column:
        max_end = greatest(acc["reach"], passage["end"])
        num_covered = acc["words"] + max_end - greatest(acc["reach"], passage["start"])
        return struct(num_covered.alias("words"), max_end.alias("reach"))

    initial = struct(*(lit(0).cast("long").alias(name) for name in ("words", "reach")))
    return aggregate(sort_array(passages), initial, merge_passage)["words"]


def _tokenize_words(texts: pa.Array) -> Words:
    return Words.of(texts, ALPHANUMERIC, lower=True)


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[BenchmarkBlock]:
    item_id = coalesce(col("item_id").cast("string"), lit("")).alias("item_id")
    items = benchmark.select(item_id, sanitize_text().alias("text")).distinct()
    (total_bytes,) = items.agg(
        F.sum(octet_length("item_id") + octet_length("text"))
    ).first()
    num_blocks = math.ceil((total_bytes or 1) / block_bytes)
    for block_idx in range(num_blocks):
        yield BenchmarkBlock(
            items.filter(
                pmod(xxhash64("item_id", "text"), num_blocks) == block_idx
            ).toArrow()
        )


def _add_findings(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    block_bytes: int,
    output_col: str,
) -> DataFrame:
    for block_idx, items in enumerate(_iter_benchmark_blocks(benchmark, block_bytes)):
        findings = make_text_udf(
            partial(_find_shard_matches, items, window), FINDINGS_SCHEMA, SHARD_BYTES
        )(sanitize_text())
        if block_idx:
            docs = materialize(docs)
            previous = col(output_col)
            findings["longest_match"] = greatest(
                previous["longest_match"], findings["longest_match"]
            )
            findings["passages"] = concat(previous["passages"], findings["passages"])
        findings["passages"] = sort_array(findings["passages"])
        docs = docs.withColumn(
            output_col, struct(*(findings[field].alias(field) for field in findings))
        )
    return docs


def _find_shard_matches(
    items: BenchmarkBlock, window: int, texts: pa.Array
) -> ColumnBatch:
    words = _tokenize_words(texts)
    shard = Coded.of(words, items.vocabulary)
    suffix_array = SuffixArray(shard.codes)
    position_to_item = parent_indices(items.lengths + 1)
    window_sizes = np.minimum(items.lengths, window)
    hits = [np.empty((0, 3), np.int64)]
    max_lengths = np.zeros(len(texts), np.int64)
    for depth, starts, low, high in suffix_array.search(items.coded.codes):
        item_idx = position_to_item[starts]
        hits.append(
            np.unique(
                np.column_stack([item_idx, low, high])[window_sizes[item_idx] == depth],
                axis=0,
            )
        )
        has_full_window = window_sizes[item_idx] <= depth
        # Ranges at the same depth are identical or disjoint, so no suffix is visited twice.
        range_starts, unique_idx = np.unique(low[has_full_window], return_index=True)
        matched = suffix_array.suffixes[
            concat_ranges(
                range_starts, high[has_full_window][unique_idx] - range_starts
            )
        ]
        max_lengths[shard.locate(matched)[0]] = depth

    item_idx, low, high = np.concatenate(hits).T
    item_idx = np.repeat(item_idx, high - low)
    positions = suffix_array.suffixes[concat_ranges(low, high - low)]
    text_idx, start = shard.locate(positions)
    order = np.lexsort((start, item_idx, text_idx))
    text_idx = text_idx[order]
    item_idx = item_idx[order]
    start = start[order]
    end = start + window_sizes[item_idx]
    run_starts, run_lengths = runs(
        text_idx, item_idx, np.cumsum(start > np.roll(end, 1))
    )
    passages = pa.StructArray.from_arrays(
        [
            start[run_starts],
            end[run_starts + run_lengths - 1],
            items.ids.take(item_idx[run_starts]),
        ],
        ["start", "end", "item_id"],
    )
    return {
        "n_words": words.counts,
        "longest_match": max_lengths,
        "passages": to_list_array(
            passages, np.bincount(text_idx[run_starts], minlength=len(texts))
        ),
    }


def _find_longest_in_shards(
    items: BenchmarkBlock, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    """For each shard, yield the matches that are longer than those in the task's earlier shards."""
    max_lengths = np.zeros(len(items.coded.codes), np.int64)
    for chunk in iter_text_chunks(batches, SHARD_BYTES):
        shard = Coded.of(_tokenize_words(chunk["text"]), items.vocabulary)
        suffix_array = SuffixArray(shard.codes)
        positions = np.full(len(max_lengths), -1)
        for depth, starts, low, _ in suffix_array.search(items.coded.codes):
            is_longer = max_lengths[starts] < depth
            max_lengths[starts[is_longer]], positions[starts[is_longer]] = (
                depth,
                suffix_array.suffixes[low[is_longer]],
            )
        improved = np.flatnonzero(positions >= 0)
        item_idx, item_start = items.coded.locate(improved)
        text_idx, start = shard.locate(positions[improved])
        yield {
            "item_id": items.ids.take(item_idx),
            "item_start": item_start,
            "length": max_lengths[improved],
            "doc_id": chunk["doc_id"].take(text_idx),
            "start": start,
        }
