"""Pack documents into fixed-length token sequences using shortest-pack-first histogram packing.

Each document is split into full-length pieces and one remainder. The packing plan uses only the
histogram of piece lengths (Krell et al., 2021), so its size depends on the sequence length rather
than the corpus size. Each piece is then assigned to a sequence by its rank among pieces of the
same length.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    rpad,
    struct,
)

from shelfcast.llm.common.arrays import to_binary_array, parent_indices, concat_ranges
from shelfcast.llm.common.batches import (
    BATCH_BYTES,
    ColumnBatch,
    map_batches,
    iter_text_chunks,
    sanitize_text,
)
from shelfcast.llm.common.tables import add_group_row_numbers, make_temp_column_names
from shelfcast.llm.tokenizing import Encoder
from shelfcast.sources.tables import create_local_df

MAX_SEQUENCE_TOKENS = 1024
TOKEN_ID_BYTES = 4

PackingPattern = tuple[int, ...]


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = MAX_SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append `eos_id` and split the result into pieces of at most `capacity` tokens.

    Returns `doc_id`, `start`, `length`, `doc_tokens` and `ids` (little-endian 32-bit integers).
    A null or empty text produces one piece containing only `eos_id`. Each row is treated as a
    document, even if its id is null or duplicated. Other columns are ignored.
    """
    encoder = Encoder(tokenizer_path)

    def tokenize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for chunk in iter_text_chunks(batches, BATCH_BYTES):
            token_ids, doc_offsets = encoder.encode(chunk["text"])
            token_ids = np.insert(token_ids, doc_offsets[1:], eos_id)
            doc_offsets += np.arange(len(doc_offsets))
            doc_lengths = np.diff(doc_offsets)
            piece_counts = -(-doc_lengths // capacity)
            doc_indices = parent_indices(piece_counts)
            starts = capacity * concat_ranges(np.zeros_like(piece_counts), piece_counts)
            piece_offsets = np.append(doc_offsets[doc_indices] + starts, len(token_ids))
            yield {
                "doc_id": chunk["doc_id"].take(doc_indices),
                "start": starts,
                "length": np.diff(piece_offsets),
                "doc_tokens": doc_lengths[doc_indices],
                "ids": to_binary_array(
                    token_ids.view(np.uint8), TOKEN_ID_BYTES * piece_offsets
                ),
            }

    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return map_batches(texts, tokenize_partition, schema)


def pack_pieces(pieces: DataFrame, capacity: int = MAX_SEQUENCE_TOKENS) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within that sequence.

    Requires `doc_id`, `start` and `length`. Other columns pass through, but existing `sequence_id`
    and `offset` columns are overwritten. Sequence ids and offsets start at 0 and have no gaps.
    Pieces of equal length are ordered by a hash of `doc_id` and `start`, and duplicates are placed
    separately. Empty input gives empty output.
    """
    rank, piece_length, start_rank, end_rank, base_sequence_id, repeats, base_offset = (
        make_temp_column_names(
            "rank", "size", "first", "end", "base", "repeats", "lead"
        )
    )
    ranked_df, histogram_df = add_group_row_numbers(
        pieces, "length", ["doc_id", "start"], rank
    )
    patterns = shortest_pack_first(
        dict(histogram_df.limit(capacity + 1).collect()), capacity
    )
    schema = ", ".join(
        f"{name} long"
        for name in (
            piece_length,
            start_rank,
            end_rank,
            base_sequence_id,
            repeats,
            base_offset,
        )
    )
    # Safe to broadcast: at most 2 * capacity patterns, each with at most sqrt(2 * capacity) distinct lengths.
    placements_df = broadcast(
        create_local_df(pieces.sparkSession, _iter_placements(patterns), schema)
    )
    join_condition = (col("length") == col(piece_length)) & col(rank).between(
        col(start_rank), col(end_rank) - 1
    )
    packed_df = ranked_df.join(placements_df, join_condition).withColumns(
        {
            "sequence_id": col(base_sequence_id)
            + expr(f"({rank} - {start_rank}) div {repeats}"),
            "offset": col(base_offset)
            + (col(rank) - col(start_rank)) % col(repeats) * col(piece_length),
        }
    )
    return packed_df.drop(rank, *placements_df.columns)


def build_sequences(
    packed_df: DataFrame, capacity: int = MAX_SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Aggregate packed `tokenize_into_pieces` rows into one row per sequence, padding `ids` to `capacity`.

    `doc_ids` and `lengths` list the pieces in order, as needed to build an attention mask.
    """
    sorted_pieces = array_sort(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    token_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padding = lit(pad_id.to_bytes(TOKEN_ID_BYTES, "little"))
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            rpad(token_ids, TOKEN_ID_BYTES * capacity, padding).alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def shortest_pack_first(
    histogram: Mapping[int, int], capacity: int
) -> list[tuple[PackingPattern, int]]:
    """Return (packing pattern, sequence count) pairs for a histogram of piece lengths.

    Pieces are placed longest first into the packs with the most free space, and packs that share a
    pattern are extended in bulk. Pieces that fit no existing pack go into new packs, as many per
    pack as will fit, so pieces of a dominant length are packed together.
    """
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"Every piece must have 1 to {capacity} tokens.")
    packs_by_free_space: dict[int, list[tuple[PackingPattern, int]]] = defaultdict(list)

    def add_packs(pattern: PackingPattern, num_packs: int) -> None:
        if pattern and num_packs:
            packs_by_free_space[capacity - sum(pattern)].append((pattern, num_packs))

    for length, num_remaining in sorted(histogram.items(), reverse=True):
        while (
            num_remaining
            and (free_space := max(packs_by_free_space, default=0)) >= length
        ):
            pattern, num_packs = packs_by_free_space[free_space].pop()
            if not packs_by_free_space[free_space]:
                del packs_by_free_space[free_space]
            num_extended = min(num_packs, num_remaining)
            add_packs(pattern, num_packs - num_extended)
            add_packs((*pattern, length), num_extended)
            num_remaining -= num_extended
        num_full_packs, remainder = divmod(num_remaining, capacity // length)
        add_packs((length,) * (capacity // length), num_full_packs)
        add_packs((length,) * remainder, 1)
    return [
        entry
        for free_space in sorted(packs_by_free_space)
        for entry in packs_by_free_space[free_space]
    ]


def _iter_placements(
    patterns: list[tuple[PackingPattern, int]],
) -> Iterator[tuple[int, ...]]:
    """Yield (length, start rank, end rank, base sequence id, repeats, offset) per pattern and length."""
    next_rank: dict[int, int] = defaultdict(int)
    base_sequence_id = 0
    for pattern, num_packs in patterns:
        offset = 0
        for length in dict.fromkeys(pattern):
            start_rank = next_rank[length]
            repeats = pattern.count(length)
            next_rank[length] += num_packs * repeats
            yield length, start_rank, next_rank[
                length
            ], base_sequence_id, repeats, offset
            offset += length * repeats
        base_sequence_id += num_packs
