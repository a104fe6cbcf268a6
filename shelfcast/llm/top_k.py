"""Exact top-k search by integer inner product, with a KD-tree per shard.

The rows are hash-partitioned into shards of bounded size, and each shard's tree is built once.
Queries are grouped into blocks and run in rounds that cover a growing number of shards. Each query
carries its kth best result into the next round, so later shards prune every bounding box that
can't beat it and return only improvements. Neither the rows nor the queries are ever broadcast or
collected.
"""

import heapq
import io
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfcast.llm.common.arrays import parent_indices, concat_ranges
from shelfcast.llm.common.batches import ColumnBatch, map_batches, as_numpy
from shelfcast.llm.common.tables import get_shuffle_partitions
from shelfcast.session import materialize
from shelfcast.sources.tables import create_local_df

SHARD_VALUES = 1 << 20
LEAF_ROWS = 256
QUERY_BLOCK_SIZE = 1024
ROUND_GROWTH_FACTOR = 16
# Below this squared length, no inner product can overflow a long.
MAX_SQUARED_LENGTH = 2.0**62
SENTINEL_SCORE = np.iinfo(np.int64).min

MATCHES_SCHEMA = "query_id long, vec_id long, score long"


@dataclass(frozen=True)
class KDTree:
    """A complete binary tree of median splits, in which node i has the children 2i+1 and 2i+2.

    `lows` and `highs` are each node's tight bounding box, and leaf j has the rows
    `bounds[j]:bounds[j + 1]`.
    """

    ids: np.ndarray
    points: np.ndarray
    bounds: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray, leaf_rows: int) -> "KDTree":
        """Split at the median of the widest dimension until no leaf exceeds `leaf_rows` rows."""
        level, lows, highs = [np.argsort(ids)], [], []
        while True:
            boxes = [
                (points[rows].min(axis=0), points[rows].max(axis=0)) for rows in level
            ]
            lows += [low for low, _ in boxes]
            highs += [high for _, high in boxes]
            if max(map(len, level)) <= max(leaf_rows, 2):
                break
            next_level = []
            for rows, (low, high) in zip(level, boxes):
                order = np.argpartition(
                    points[rows, np.argmax(high - low)], len(rows) // 2
                )
                next_level += np.split(rows[order], [len(rows) // 2])
            level = next_level
        order = np.concatenate(level)
        downcast_points = points[order].astype(
            np.min_scalar_type(-1 - np.abs(points).max())
        )
        bounds = np.cumsum([0, *map(len, level)])
        return cls(ids[order], downcast_points, bounds, np.array(lows), np.array(highs))

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        scores: np.ndarray,
        ids: np.ndarray,
    ) -> int:
        """Update each query's top-k `scores` and `ids` in place and return the comparison count.

        Nodes are visited in best-first order. A query skips any node whose upper bound is below
        its current kth score.
        """
        first_leaf = len(self.lows) // 2
        num_comparisons = 0
        split_queries = np.hstack(
            [np.maximum(queries, 0), np.minimum(queries, 0)]
        ).astype(float)
        corners = np.hstack([self.highs, self.lows]).astype(float)
        max_abs_score = float(
            (np.abs(split_queries) @ np.abs(corners).max(axis=0)).max()
        )
        # Doubles are faster, and exact up to 2**53. Beyond that the bounds get a margin.
        dtype, margin = (
            (float, 0) if max_abs_score < 2**52 else (np.int64, max_abs_score * 1e-9)
        )
        queries = queries.astype(dtype)
        points = self.points.astype(dtype)
        heap = [(0.0, 0, np.arange(len(queries)), np.full(len(queries), np.inf))]
        while heap:
            _, node, active_idx, upper_bounds = heapq.heappop(heap)
            active_idx = active_idx[upper_bounds >= scores[active_idx, -1]]
            if not len(active_idx):
                continue
            if node < first_leaf:
                children = [2 * node + 1, 2 * node + 2]
                for child, upper_bounds in zip(
                    children, corners[children] @ split_queries[active_idx].T + margin
                ):
                    heapq.heappush(
                        heap, (-upper_bounds.max(), child, active_idx, upper_bounds)
                    )
                continue
            leaf = slice(*self.bounds[node - first_leaf :][:2])
            leaf_scores = (queries[active_idx] @ points[leaf].T).astype(np.int64)
            _merge_top_k(
                scores, ids, active_idx, query_ids, leaf_scores, self.ids[leaf]
            )
            num_comparisons += leaf_scores.size
        return num_comparisons


def quantize_vector(vector: Column | str, scale: int = 256) -> Column:
    """Quantize each component x of a vector to floor(scale * x).

    Returns null if the vector is null, contains a null or non-finite component, or has a norm so
    large that its scores could overflow.
    """
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)
    return when(
        squared_norm < MAX_SQUARED_LENGTH, transform(scaled, lambda x: floor(x))
    )


def find_top_k_matches(
    corpus_df: DataFrame,
    queries_df: DataFrame,
    k: int = 5,
    shard_values: int = SHARD_VALUES,
    leaf_rows: int = LEAF_ROWS,
) -> DataFrame:
    """Return each query's `k` corpus rows with the highest inner product, or all if fewer exist.

    Both inputs have `vec_id` and a `vector` from `quantize_vector`. Returns `query_id`, a 1-based
    `rank`, `vec_id` and `score`. Ties go to the smaller id, and a query never matches its own id.

    Rows with a null id or vector are dropped, and shorter vectors are zero-padded. Duplicate rows
    count once, and queries that share an id share one ranking. Other columns are ignored, and if
    either input is empty so is the result. A shard holds about `shard_values` components.
    """
    corpus_df, queries_df = (
        materialize(_clean_vectors(df)) for df in (corpus_df, queries_df)
    )
    num_rows, dim = corpus_df.agg(
        count("*"), greatest(F.max(size("vector")), lit(1))
    ).first()
    num_shards = max(1, math.ceil(num_rows * dim / shard_values))
    num_blocks = max(1, math.ceil(queries_df.count() / QUERY_BLOCK_SIZE))
    num_partitions = get_shuffle_partitions(corpus_df)

    def build_shard_tree(shard: pa.Table) -> pa.Table:
        points = _to_matrix(shard["vector"].combine_chunks(), dim)
        tree = KDTree.build(shard["vec_id"].to_numpy(), points, leaf_rows)
        buffer = io.BytesIO()
        np.savez(buffer, **vars(tree))
        return pa.table({"shard": shard["shard"][:1], "tree": [buffer.getvalue()]})

    sharded_df = corpus_df.withColumn(
        "shard", pmod(xxhash64("vec_id", "vector"), num_shards)
    )
    trees = sharded_df.repartition(num_partitions, "shard").groupBy("shard")
    trees = materialize(trees.applyInArrow(build_shard_tree, "shard long, tree binary"))

    query_vectors_df = queries_df.withColumnRenamed("vec_id", "query_id")
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    top_k_df = create_local_df(
        corpus_df.sparkSession, [], f"{MATCHES_SCHEMA}, rank int"
    )
    shards_searched = 0
    while shards_searched < num_shards:
        shard_offsets = sequence(
            lit(shards_searched),
            lit(min(num_shards, ROUND_GROWTH_FACTOR * shards_searched + 1) - 1),
        )
        shards_searched = ROUND_GROWTH_FACTOR * shards_searched + 1
        block_trees_df = (
            query_vectors_df.join(top_k_df.filter(col("rank") == k), "query_id", "left")
            .groupBy(pmod(xxhash64("query_id", "vector"), num_blocks).alias("block"))
            .agg(
                collect_list(struct("query_id", "vector", "score", "vec_id")).alias(
                    "queries"
                )
            )
            .withColumn("step", explode(shard_offsets))
            .select(
                ((col("block") + col("step")) % num_shards).alias("shard"), "queries"
            )
            .repartition(num_partitions, "shard")
            .join(trees.hint("merge"), "shard")
        )
        matches_df = top_k_df.drop("rank").union(
            map_batches(block_trees_df, partial(_search_trees, k), MATCHES_SCHEMA)
        )
        ranked_df = matches_df.withColumn("rank", row_number().over(rank_window))
        top_k_df = materialize(ranked_df.filter(col("rank") <= k))
    return top_k_df.select("query_id", "rank", "vec_id", "score")


def _clean_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    return typed_df.dropna().distinct()


def _to_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """Stack the vectors as matrix rows, truncated or zero-padded to `dim` columns."""
    sizes = as_numpy(vectors.value_lengths())
    col_idx = concat_ranges(np.zeros_like(sizes), sizes)
    in_bounds = col_idx < dim
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[parent_indices(sizes)[in_bounds], col_idx[in_bounds]] = as_numpy(
        vectors.flatten()
    )[in_bounds]
    return matrix


def _search_trees(k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    """For each query block and tree, yield the matches that beat a query's current kth best."""
    for batch in batches:
        for block, serialized_tree in zip(batch["queries"], batch["tree"]):
            tree = KDTree(**np.load(io.BytesIO(serialized_tree.as_py())))
            get_field = block.values.field
            query_ids = as_numpy(get_field("query_id"))
            kth_score = as_numpy(get_field("score").fill_null(SENTINEL_SCORE))[:, None]
            kth_id = as_numpy(get_field("vec_id").fill_null(0))[:, None]
            scores = np.repeat(kth_score, k, axis=1)
            ids = np.repeat(kth_id, k, axis=1)
            tree.search(
                query_ids,
                _to_matrix(get_field("vector"), tree.points.shape[1]),
                scores,
                ids,
            )
            is_better = (scores != kth_score) | (ids != kth_id)
            query_idx, _ = np.nonzero(is_better)
            yield {
                "query_id": query_ids[query_idx],
                "vec_id": ids[is_better],
                "score": scores[is_better],
            }


def _merge_top_k(
    scores: np.ndarray,
    ids: np.ndarray,
    active_idx: np.ndarray,
    query_ids: np.ndarray,
    leaf_scores: np.ndarray,
    leaf_ids: np.ndarray,
) -> None:
    """Merge a leaf's candidates into the top-k `scores` and `ids` of active queries, in place."""
    row_idx, col_idx = np.nonzero(leaf_scores >= scores[active_idx, -1:])
    query_idx = active_idx[row_idx]
    score = leaf_scores[row_idx, col_idx]
    match_id = leaf_ids[col_idx]
    is_better = (match_id != query_ids[query_idx]) & (
        (score > scores[query_idx, -1]) | (match_id < ids[query_idx, -1])
    )
    updated_idx = np.unique(query_idx[is_better])
    k = scores.shape[1]
    query_idx = np.concatenate([query_idx[is_better], np.repeat(updated_idx, k)])
    score = np.concatenate([score[is_better], scores[updated_idx].ravel()])
    match_id = np.concatenate([match_id[is_better], ids[updated_idx].ravel()])
    order = np.lexsort((match_id, ~score, query_idx))
    top_idx = order[
        np.searchsorted(query_idx[order], updated_idx)[:, None] + np.arange(k)
    ]
    scores[updated_idx], ids[updated_idx] = score[top_idx], match_id[top_idx]
