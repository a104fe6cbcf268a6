"""Self-join of documents by the Jaccard similarity of their word n-grams, with MinHash banding.

1. Exact duplicates collapse into one node per distinct text, with a banded MinHash signature.
2. A shuffle on the band hashes finds the LSH buckets. Each member gets an edge only to its bucket's
   lowest node, so a bucket costs one row per member. Connected nodes form a candidate group.
3. In a large group, the texts close to the centroid form its core. By the triangle inequality they
   are all linked, so large sets of near-duplicates are never compared pairwise. Neither are large
   sets of texts that share boilerplate: an exact prefix filter splits their oversized buckets.
4. Each group is split into blocks that fit in memory. A text is shuffled once to each pair of
   blocks (a tile) in which it has a candidate pair to verify, however many bands the pair shares.
5. Each tile verifies its pairs on their full n-gram sets as one matrix, and emits only a link
   count and a spanning edge per text. The connected components of those edges are the clusters.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_or,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    md5,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    shiftright,
    signum,
    struct,
    unhex,
    when,
    xxhash64,
)

from shelfcast.llm.common.arrays import sizes_to_offsets, runs
from shelfcast.llm.common.batches import (
    MEGABYTE,
    ColumnBatch,
    iter_group_chunks,
    map_batches,
    as_numpy,
    make_text_udf,
    sanitize_text,
)
from shelfcast.llm.common.components import connected_components, find_component_roots
from shelfcast.llm.common.tables import (
    bloom_prefilter,
    get_shuffle_partitions,
    make_temp_column_names,
)
from shelfcast.llm.gram_sets import (
    SimilarityConfig,
    against_centre,
    band_hashes,
    centre,
    overlaps,
)
from shelfcast.session import materialize, enable_skew_split

DEFAULT_SIMILARITY = SimilarityConfig()

# A block holds about one shuffle partition's share of the candidate texts, clamped to these bounds.
# Every text has a minimum weight, which limits a block's row count as well as its size in bytes.
BLOCK_BYTES = (MEGABYTE // 4, 2 * MEGABYTE)
MIN_DOC_WEIGHT = 2048
# Maximum number of texts sampled per centroid. The centroid affects performance, not the links.
NUM_VOTERS = 15
# Buckets with more members than this are split by their rarest n-grams, without losing any links.
CROWDED_BUCKET = 32


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return one row per document: `doc_id`, its cluster as `class_id`, and its `n_links` count.

    A cluster is a connected component of linked documents, identified by its minimum `doc_id`,
    which is null only if all its ids are null. Identical texts and duplicate rows are linked to
    each other and count once each. Other columns are ignored, and empty input returns no rows.
    """
    signatures = _compute_signatures(docs, similarity)
    clusters = enable_skew_split(_cluster_texts(docs, signatures, similarity))
    return signatures.join(clusters, "digest").select("doc_id", "class_id", "n_links")


def deduplicate_by_cluster(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep exactly one unchanged row per `cluster_near_duplicates` cluster: the lowest `doc_id`.

    Null ids sort last. Ties on id are broken by hashes of the text and the other columns.
    """
    digest_col, row_number_col = make_temp_column_names("digest", "place")
    representatives = _cluster_texts(
        docs, _compute_signatures(docs, similarity), similarity
    ).filter("is_head")
    digest_window = Window.partitionBy(digest_col).orderBy(
        asc_nulls_last("doc_id"),
        xxhash64(struct("*").dropFields("text").cast("string")),
    )
    ranked = docs.withColumn(digest_col, _text_digest()).withColumn(
        row_number_col, row_number().over(digest_window)
    )
    deduplicated = ranked.filter(col(row_number_col) == 1)
    deduplicated = deduplicated.join(
        representatives.select(col("digest").alias(digest_col)), digest_col, "left_semi"
    )
    return deduplicated.drop(digest_col, row_number_col)


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return every linked pair of distinct texts as `left_id`, `right_id` and `similarity`.

    Each text is identified by the minimum id of its exact duplicates. Unlike
    `cluster_near_duplicates`, the output is quadratic in the largest group of near-duplicates.
    """
    candidates = _Candidates(
        docs, _deduplicate_texts(_compute_signatures(docs, similarity))
    )
    large_groups = candidates.crowds(similarity).withColumn("in_core", lit(False))
    tiles = candidates.tiles(candidates.in_blocks(large_groups), large_groups)
    schema = "left_id long, right_id long, similarity double"
    return map_batches(tiles, partial(_emit_similar_pairs, similarity), schema)


class _Candidates:
    """The `members` of all shared LSH buckets, and their `texts` with the group id as `root`."""

    def __init__(self, docs: DataFrame, distinct_texts: DataFrame):
        node_buckets = distinct_texts.select("node", explode("bands").alias("bucket"))
        buckets = node_buckets.groupBy("bucket").agg(
            expr("min(node) root"), expr("count(*) n")
        )
        is_oversized = (col("n") > CROWDED_BUCKET).alias("crowded")
        shared_buckets = enable_skew_split(
            buckets.filter("n > 1").select("bucket", "root", is_oversized)
        )
        self.members = materialize(node_buckets.join(shared_buckets, "bucket"))

        nodes = self.members.groupBy("node").agg(F.max("crowded").alias("crowded"))
        nodes = nodes.join(
            connected_components(self.members.select("node", "root")), "node"
        )
        nodes = materialize(distinct_texts.drop("bands").join(nodes, "node"))
        prefiltered_docs = bloom_prefilter(docs, nodes, "doc_id")
        doc_texts = prefiltered_docs.select(
            "doc_id", _text_digest(), sanitize_text()
        ).toDF("id", "of", "text")
        join_condition = col("id").eqNullSafe(col("doc_id")) & (
            col("of") == col("digest")
        )
        self.texts = materialize(
            doc_texts.join(nodes, join_condition)
            .drop("id", "of")
            .dropDuplicates(["node"])
        )
        (total_weight,) = self.texts.agg(F.sum("weight")).first()
        self._block_bytes = int(
            np.clip((total_weight or 0) // get_shuffle_partitions(docs), *BLOCK_BYTES)
        )

    def crowds(self, similarity: SimilarityConfig) -> DataFrame:
        """Compare the nodes of each group larger than one block with that group's centroid."""

        def compute_centroid(sample: pa.Table) -> pa.Table:
            centroid = centre(similarity, sample["text"].combine_chunks())
            return pa.table({"root": sample["root"][:1], "centre": [centroid]})

        group_weights = self.texts.groupBy("root").agg(F.sum("weight").alias("total"))
        large_roots = enable_skew_split(
            group_weights.filter(col("total") > self._block_bytes)
        )
        large_groups = materialize(self.texts.join(large_roots, "root", "left_semi"))
        samples = large_groups.groupBy(
            "root", pmod(F.hash("digest"), NUM_VOTERS).alias("seat")
        )
        samples = samples.agg(min_by("text", "digest").alias("text"))
        centroids = samples.groupBy("root").applyInArrow(
            compute_centroid, "root long, centre binary"
        )
        schema = "in_core boolean, others array<long>, surplus int"
        result_cols = make_text_udf(partial(against_centre, similarity), schema)(
            "text", "centre"
        )
        result_cols |= {
            name: when(col("crowded"), result_cols[name])
            for name in ("others", "surplus")
        }
        compared = large_groups.join(enable_skew_split(centroids), "root").withColumns(
            result_cols
        )
        return materialize(compared.select("node", "root", *result_cols))

    def in_blocks(self, large_groups: DataFrame) -> DataFrame:
        """Assign each node a `block`. Core blocks count down from -1, the others up from 0."""
        flags = large_groups.select("node", "in_core", lit(True).alias("in_crowd"))
        nodes = materialize(
            self.texts.drop("text").join(flags, "node", "left").fillna(False)
        )
        num_blocks = ceil(F.sum("weight") / self._block_bytes).alias("blocks")
        block_counts = enable_skew_split(
            nodes.groupBy("root", "in_core").agg(num_blocks)
        )
        block_idx = pmod(xxhash64("digest"), col("blocks"))
        block = when(col("in_core"), -1 - block_idx).otherwise(block_idx).alias("block")
        joined = nodes.join(block_counts, ["root", "in_core"])
        return materialize(
            joined.select("node", "root", "copies", "in_core", "in_crowd", block)
        )

    def tiles(self, node_blocks: DataFrame, large_groups: DataFrame) -> DataFrame:
        """Replicate each text to every `tile` that needs it, sorted by tile and `side`."""
        members = (
            self.members.drop("root")
            .unionByName(
                _build_prefix_buckets(large_groups).withColumn("crowded", lit(False))
            )
            .join(node_blocks.drop("root"), "node")
            .filter("not (crowded and in_crowd)")
        )
        # Store the blocks that a text must be compared with as a bitmap, 64 blocks per row.
        bucket_bitmaps = members.groupBy(
            "bucket", expr("in_core as of_core"), expr("shiftright(block, 6) as page")
        ).agg(expr("bit_or(shiftleft(1L, int(block & 63))) as bits"))
        node_bitmaps = (
            members.withColumn("of_core", explode(lit([False, True])))
            .filter("not (in_core and of_core)")
            .join(enable_skew_split(bucket_bitmaps), ["bucket", "of_core"])
            .groupBy("node", "block", "page")
            .agg(bit_or("bits").alias("bits"))
        )
        other_block = col("page") * 64 + col("bit")
        num_partitions = get_shuffle_partitions(node_blocks)
        low = least("block", other_block)
        high = greatest("block", other_block)
        tile = xxhash64("root", low, high)
        # Assign a group's tiles to partitions round-robin. Hashing would put several in one.
        round_robin_idx = F.hash("root") + shiftright(high * (high + 1), 1) + low
        return (
            self.texts.join(node_bitmaps, "node")
            .selectExpr(
                "*",
                "explode(filter(sequence(0, 63), at -> getbit(bits, at) = 1)) as bit",
            )
            .withColumns(
                {"tile": tile, "side": signum(col("block") - other_block).cast("int")}
            )
            .withColumn("task", pmod(round_robin_idx, num_partitions).cast("int"))
            .repartitionById(num_partitions, "task")
            .select("tile", "side", "node", "doc_id", "copies", "text")
            .sortWithinPartitions("tile", "side")
        )


def _text_digest() -> Column:
    return unhex(md5(sanitize_text()))


def _compute_signatures(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    hash_bands = partial(band_hashes, similarity, *similarity.banding())
    return materialize(
        docs.select(
            col("doc_id").cast("long"),
            _text_digest().alias("digest"),
            greatest(octet_length("text"), lit(MIN_DOC_WEIGHT)).alias("weight"),
            make_text_udf(hash_bands, "bands array<long>", MEGABYTE // 2)(
                sanitize_text()
            )["bands"].alias("bands"),
        )
    )


def _deduplicate_texts(signatures: DataFrame) -> DataFrame:
    texts = signatures.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        count("*").alias("copies"),
        F.max("weight").alias("weight"),
        first("bands").alias("bands"),
    )
    return materialize(texts.withColumn("node", monotonically_increasing_id()))


def _build_prefix_buckets(large_groups: DataFrame) -> DataFrame:
    """Build the replacements for oversized buckets: one `bucket` per shared prefix n-gram.

    Prefixes take the rarest n-grams first. All n-grams of a centroid map to a single bucket, which
    holds only the texts that consist mostly of centroid n-grams.
    """
    ngrams = large_groups.select(
        "node", "root", "surplus", explode("others").alias("gram")
    )
    ngrams = ngrams.select("node", "surplus", xxhash64("root", "gram").alias("bucket"))
    shared_buckets = enable_skew_split(
        ngrams.groupBy("bucket").count().filter("count > 1")
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "bucket")
    ranked = ngrams.join(shared_buckets, "bucket").withColumn(
        "rank", row_number().over(frequency_window)
    )
    centroid_buckets = large_groups.filter("surplus < 0").select(
        "node", xxhash64("root")
    )
    return (
        ranked.filter("rank > surplus").select("node", "bucket").union(centroid_buckets)
    )


def _cluster_texts(
    docs: DataFrame, signatures: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    texts = _deduplicate_texts(signatures)
    candidates = _Candidates(docs, texts)
    large_groups = candidates.crowds(similarity)
    node_blocks = candidates.in_blocks(large_groups)
    tiles = candidates.tiles(node_blocks, large_groups)
    schema = "node long, root long, links long"
    tile_edges = map_batches(tiles, partial(_aggregate_links, similarity), schema)
    edges = materialize(tile_edges.union(_build_core_links(node_blocks)))
    components = connected_components(edges.drop("links")).join(
        edges.groupBy("node").agg(F.sum("links").alias("links")), "node"
    )
    texts = texts.join(components, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    representative = F.min(struct(col("doc_id").isNull(), "doc_id", "digest")).alias(
        "head"
    )
    return texts.join(
        enable_skew_split(texts.groupBy("root").agg(representative)), "root"
    ).select(
        "digest",
        col("head.doc_id").alias("class_id"),
        (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        (col("head.digest") == col("digest")).alias("is_head"),
    )


def _build_core_links(node_blocks: DataFrame) -> DataFrame:
    """For each core text, return an edge to the core's lowest node and its in-core link count."""
    members = node_blocks.filter("in_core")
    cores = members.groupBy("root").agg(
        F.min("node").alias("first"), F.sum("copies").alias("n")
    )
    linked = members.join(enable_skew_split(cores), "root").filter("n > copies")
    return linked.selectExpr("node", "first as root", "n - copies as links")


def _verify_candidates(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield chunks of whole tiles, with the two row indices and the similarity of every link."""
    for chunk in iter_group_chunks(batches, "tile", MEGABYTE // 4):
        ngrams, counts = similarity.grams(chunk["text"])
        offsets = sizes_to_offsets(counts)
        side = as_numpy(chunk["side"])
        links = []
        for start, num_rows in zip(*runs(as_numpy(chunk["tile"]))):
            end = start + num_rows
            # A diagonal tile compares a block with itself and has side 0. Others have -1 and 1.
            num_left = int((side[start:end] <= 0).sum())
            num_right = int((side[start:end] >= 0).sum())
            intersections, set_sizes = overlaps(
                ngrams[offsets[start] : offsets[end]],
                counts[start:end],
                num_left,
                num_right,
            )
            jaccard = intersections / (
                set_sizes[:num_left, None]
                + set_sizes[num_rows - num_right :]
                - intersections
            )
            left, right = np.nonzero(
                np.triu(jaccard >= similarity.threshold, num_right - num_rows + 1)
            )
            links.append((start + left, end - num_right + right, jaccard[left, right]))
        yield chunk, *map(np.concatenate, zip(*links))


def _aggregate_links(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    for chunk, left, right, _ in _verify_candidates(similarity, batches):
        nodes = as_numpy(chunk["node"])
        copies = as_numpy(chunk["copies"])
        num_rows = len(chunk)
        link_counts = np.bincount(left, copies[right], num_rows) + np.bincount(
            right, copies[left], num_rows
        )
        linked_idx = np.flatnonzero(link_counts)
        yield {
            "node": nodes[linked_idx],
            "root": nodes[find_component_roots(num_rows, left, right)[linked_idx]],
            "links": link_counts[linked_idx].astype(np.int64),
        }


def _emit_similar_pairs(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    for chunk, left, right, jaccard in _verify_candidates(similarity, batches):
        ids = chunk["doc_id"]
        sort_keys = as_numpy(ids.fill_null(np.iinfo(np.int64).max))
        is_ordered = sort_keys[left] <= sort_keys[right]
        yield {
            "left_id": ids.take(np.where(is_ordered, left, right)),
            "right_id": ids.take(np.where(is_ordered, right, left)),
            "similarity": jaccard,
        }
