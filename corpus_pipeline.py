"""Five-stage pipeline that turns a raw corpus into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory.
Every stage except the last preserves its input columns. The first stage removes null and empty
texts and the second removes duplicate rows, but all stages accept both, as well as null ids,
extra columns and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, crc32, length

from shelfcast.llm import decontamination, jaccard_join, language_id, packing
from shelfcast.llm.pii import detection
from shelfcast.llm.queries import TOKENIZER_FILE, read
from shelfcast.llm.tokenizing import get_tokenizer_path
from shelfcast.session import new_shared_folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents that contain no letters or match none of the corpus's languages.

    Language profiles are fitted on the `lang` column. If it is entirely null, there are no
    profiles to score against and all documents are kept.
    """
    profiles = language_id.fit_profiles(docs)
    return (
        language_id.filter_by_language_score(docs, profiles)
        if profiles.languages
        else docs
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest-id row per cluster of exact and near duplicates.

    Texts with no words form a single cluster.
    """
    return jaccard_join.deduplicate_by_cluster(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark 10-gram or an entire shorter benchmark item.

    N-grams are word-level. Texts with no words are kept.
    """
    return decontamination.remove_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with tags and recompute `n_chars`. All rows are kept, including null texts."""
    masked_df = detection.mask_pii(docs, detection.fit_tagger(docs))
    return masked_df.withColumn(
        "n_chars", coalesce(length("text").cast("long"), "n_chars")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token `ids` and its position in a sequence.

    A null or empty text becomes a single end token. Use `packing.build_sequences` to concatenate
    the pieces into padded rows.
    """
    packed_df = packing.pack_pieces(
        packing.tokenize_into_pieces(docs, get_tokenizer_path(TOKENIZER_FILE))
    )
    return packed_df.withColumn("ids_crc32", crc32("ids"))


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, checkpointing each output as Parquet in the shared folder."""
    output_dir = new_shared_folder(spark, "corpus")
    docs = read(spark, sf_dir, "documents")
    for stage_name, stage in PIPELINE_STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{output_dir}/{stage_name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{output_dir}/{stage_name}")
    return docs
