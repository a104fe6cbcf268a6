"""Queries that run the corpus operators on a folder of tables, reducing large outputs to digests.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, toxic),
`benchmark` (item_id, text) and `embeddings` (vec_id, embedding). Queries that train a model hold
out one fold of the documents, chosen by a checksum of the id. A document with a null id belongs to
no fold, so it is in neither the training set nor the held-out set.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    sort_array,
    transform,
    trim,
)

from shelfcast.llm import (
    decontamination,
    jaccard_join,
    language_id,
    lm_scoring,
    packing,
    sharding,
    substring_dedup,
    top_k,
    toxicity,
)
from shelfcast.llm.pii import detection
from shelfcast.llm.tokenizing import get_tokenizer_path
from shelfcast.sources.tables import table_path

TOKENIZER_FILE = "byte_bpe_50k.json"
NUM_SHARDS = 16
QUERY_STRIDE = 50


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a corpus table with all of its columns."""
    return spark.read.parquet(table_path(folder, table))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on 80% of the documents."""
    docs = read(spark, folder, "documents")
    held_out = _fold_id(5) == 0
    predictions = language_id.identify_language(
        docs, language_id.fit_profiles(docs.filter(~held_out))
    )
    return predictions.select("doc_id", _held_out_flag(held_out), "lang_pred", "score")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack tokenized documents into 1,024-token sequences and return each piece's position."""
    pieces = packing.tokenize_into_pieces(
        read(spark, folder, "documents"), get_tokenizer_path(TOKENIZER_FILE)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return packing.pack_pieces(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log probability under a model trained on 90% of the documents."""
    docs = read(spark, folder, "documents")
    held_out = _fold_id(10) == 0
    model = lm_scoring.fit_language_model(docs.filter(~held_out))
    return lm_scoring.score_texts(docs, model).select(
        "doc_id",
        _held_out_flag(held_out),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the rule-based matches."""
    docs = read(spark, folder, "documents")
    detections = detection.detect_pii(docs, detection.fit_tagger(docs))
    rule_spans = F.filter("spans", lambda span: span["by_rule"])

    def count_rule_spans(kind: str) -> Column:
        return size(F.filter(rule_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def serialize_spans(spans: Column | str) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    return detections.select(
        "doc_id",
        *(
            count_rule_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        sha2(serialize_spans(rule_spans), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 5 neighbours of every 50th embedding by quantized inner product."""
    vector = top_k.quantize_vector("embedding").alias("vector")
    vectors = read(spark, folder, "embeddings").select("vec_id", vector)
    return top_k.find_top_k_matches(
        vectors, vectors.filter(col("vec_id") % QUERY_STRIDE == 0)
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words that substring deduplication removes per document, and hash the rest."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    normalized_text = regexp_replace(
        coalesce("text", lit("")), r"[ \t-\r]{2,}|[\t-\r]", " "
    )
    return substring_dedup.remove_duplicate_substrings(docs).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(trim(normalized_text), 256).alias("kept_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and its number of links."""
    return jaccard_join.cluster_near_duplicates(read(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained on 75% of the labels."""
    docs = read(spark, folder, "documents")
    held_out = _fold_id(4) == 2
    model = toxicity.fit_toxicity(docs, read(spark, folder, "labels").filter(~held_out))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", _held_out_flag(held_out), "score", "predicted")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot among 16 equal-weight shards, and its shard among 17."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    records = read(spark, folder, "documents").select(
        "doc_id",
        (octet_length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
    )
    assigned = sharding.assign_shards(
        records, [1] * NUM_SHARDS, ties=["text_crc32", "size"]
    )
    return assigned.withColumn(
        "grown_shard", sharding.shard_for_key("doc_id", [1] * (NUM_SHARDS + 1))
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and summarize the matched items."""
    docs, benchmark = (
        read(spark, folder, table) for table in ("documents", "benchmark")
    )
    item_ids = sort_array(array_distinct("passages.item_id"))
    return decontamination.find_contamination(
        docs.select("doc_id", "text"), benchmark
    ).select(
        "doc_id",
        "n_words",
        decontamination.count_covered_words("passages").alias("n_hit"),
        size(item_ids).cast("long").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        (size("passages") > 0).alias("contaminated"),
        "longest_match",
    )


ALL = (
    document_languages,
    packed_pieces,
    language_model_scores,
    personal_data_spans,
    nearest_embeddings,
    repeated_passages,
    near_duplicate_classes,
    toxicity_scores,
    document_shards,
    benchmark_contamination,
)


def _fold_id(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def _held_out_flag(held_out: Column) -> Column:
    return coalesce(held_out, lit(False)).alias("held_out")
