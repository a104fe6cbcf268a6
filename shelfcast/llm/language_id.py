"""Language identification by word-first backoff, based on HeLI (Jauhiainen et al., 2016).

A word found in any language profile is scored by its log frequency in each language. An unseen word
backs off to its longest character n-grams found in any profile, trying shorter ones as needed. A
text is assigned the language with the highest total score over all its words.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    greatest,
    lit,
    log10,
    when,
)

from shelfcast.llm.common.arrays import (
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    runs,
    sums,
    count_by_key,
)
from shelfcast.llm.common.batches import (
    MEGABYTE,
    ColumnBatch,
    map_batches,
    make_text_udf,
    iter_text_chunks,
    sanitize_text,
)
from shelfcast.llm.common.tables import uniform
from shelfcast.llm.common.words import (
    Words,
    make_byte_class,
    hash_spans,
    match_byte_class,
    concat_texts,
    to_utf8_bytes,
)
from shelfcast.session import materialize
from shelfcast.sources.tables import create_local_df

UNDETERMINED = "und"
MAX_NGRAM_SIZE = 4
# The log10 frequency assigned to a language for a feature that appears only in other profiles.
UNSEEN_FEATURE_PENALTY = -7.0
WORD_FEATURE = 0

_ASCII_LETTER = make_byte_class(rb"[A-Za-z]")


@dataclass(frozen=True)
class LanguageProfiles:
    """The frequent words and n-grams of each language, as a sparse feature-by-language matrix.

    Feature i occurs in the languages indexed by `speakers[bounds[i]:bounds[i + 1]]`, and `gains`
    holds how far its log frequency in each of them exceeds `UNSEEN_FEATURE_PENALTY`.
    """

    languages: list[str]
    features: pd.Index
    bounds: np.ndarray
    speakers: np.ndarray
    gains: np.ndarray

    def predict(self, texts: pa.Array) -> ColumnBatch:
        """Return the most likely language of each text and its confidence score."""
        words = _tokenize_letter_words(texts)
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        codes, gains, is_known = self._word_gains(words)
        totals = np.column_stack(
            [sums(lang_gains[codes], words.bounds) for lang_gains in gains]
        )
        word_counts = np.maximum(words.counts, 1)
        # Words aren't independent evidence, so scale margins by their noise, sqrt(word count).
        odds = 10 ** (
            (totals - totals.max(axis=1, keepdims=True)) / np.sqrt(word_counts)[:, None]
        )
        best_idx = np.where(
            words.counts > 0, totals.argmax(axis=1), len(self.languages)
        )
        return {
            "lang_pred": pa.array([*self.languages, UNDETERMINED]).take(best_idx),
            "score": sums(is_known[codes], words.bounds)
            / word_counts
            / odds.sum(axis=1),
        }

    def _word_gains(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's code, the gains by language and code, and which codes matched."""
        codes, hashes, example_idx = _factorize_words(words)
        gains, is_known = self._mean_gains(hashes, np.arange(len(hashes)), len(hashes))
        for ngram_size in range(MAX_NGRAM_SIZE, 0, -1):
            unseen = np.flatnonzero(~is_known)
            ngrams, word_idx = _extract_char_ngrams(
                words, example_idx[unseen], ngram_size
            )
            gains[:, unseen], is_known[unseen] = self._mean_gains(
                ngrams, word_idx, len(unseen)
            )
        return codes, gains, is_known

    def _mean_gains(
        self, hashes: np.ndarray, word_idx: np.ndarray, num_words: int
    ) -> tuple[np.ndarray, np.ndarray]:
        rows = self.features.get_indexer(hashes.view(np.int64))
        rows, word_idx = rows[rows >= 0], word_idx[rows >= 0]
        row_sizes = self.bounds[rows + 1] - self.bounds[rows]
        entry_idx = concat_ranges(self.bounds[rows], row_sizes)
        flat_idx = self.speakers[entry_idx] * num_words + np.repeat(word_idx, row_sizes)
        totals = np.bincount(
            flat_idx, self.gains[entry_idx], len(self.languages) * num_words
        )
        match_counts = np.bincount(word_idx, minlength=num_words)
        return (
            totals.reshape(len(self.languages), num_words)
            / np.maximum(match_counts, 1),
            match_counts > 0,
        )


def fit_profiles(
    labelled: DataFrame,
    docs_per_language: int = 10_000,
    max_languages: int = 256,
    max_features: int = 2_000_000,
) -> LanguageProfiles:
    """Fit language profiles on the `text` and `lang` of rows with a non-null `lang`.

    Each of the `max_languages` most frequent languages is trained on a hash sample of about
    `docs_per_language` rows, or on all its rows if it has fewer. Words and n-grams are counted in
    Spark, and only the most frequent are collected to the driver: at most `max_features`, split
    evenly across languages and n-gram sizes.
    """
    spark = labelled.sparkSession
    train_df = labelled.where(col("lang").isNotNull())
    lang_counts = (
        train_df.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .take(max_languages)
    )
    sample_rates = [
        (lang, code, docs_per_language / num_docs)
        for code, (lang, num_docs) in enumerate(lang_counts)
    ]
    sample = (
        train_df.select("doc_id", "lang", sanitize_text().alias("text"))
        .join(
            broadcast(
                create_local_df(
                    spark, sample_rates, "lang string, code long, rate double"
                )
            ),
            "lang",
        )
        .where(uniform("doc_id", "text") < col("rate"))
    )
    schema = "code long, size int, feature long, n long"
    counts = map_batches(sample.select("code", "text"), _count_features, schema)
    counts = materialize(
        counts.groupBy("code", "size", "feature").agg(F.sum("n").alias("n"))
    )

    top_k = max_features // (max(len(lang_counts), 1) * (MAX_NGRAM_SIZE + 1))
    top_features = counts.join(
        broadcast(_compute_count_cutoffs(counts, top_k)), ["code", "size"]
    ).where("n >= least")
    gain = greatest(log10(col("n") / col("total")) - UNSEEN_FEATURE_PENALTY, lit(0.0))
    table = top_features.select(
        "feature", "code", gain.cast("float").alias("gain")
    ).toArrow()
    table = table.sort_by([("feature", "ascending"), ("code", "ascending")])
    features, lang_codes, gains = (column.to_numpy() for column in table.columns)
    run_starts, langs_per_feature = runs(features)
    languages = [lang for lang, _ in lang_counts]
    return LanguageProfiles(
        languages,
        pd.Index(features[run_starts]),
        sizes_to_offsets(langs_per_feature),
        lang_codes,
        gains,
    )


def identify_language(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add `lang_pred` and its `score` from 0 to 1 to every row, based only on the full `text`.

    A text that is null or has no letters is `und` with score 0, as is every text if the profiles
    are empty. A text in a script that no profile covers has score 0. Ties are broken by most
    training rows, then by language name. Duplicate rows get identical results, existing columns
    with the output names are overwritten, and empty input returns no rows.
    """
    return docs.withColumns(
        make_text_udf(profiles.predict, "lang_pred string, score double")(
            sanitize_text()
        )
    )


def filter_by_language_score(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float = 0.5
) -> DataFrame:
    """Return the rows, unchanged, whose language is identified with at least `min_score`."""
    prediction = make_text_udf(profiles.predict, "lang_pred string, score double")(
        sanitize_text()
    )
    return docs.where(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def _compute_count_cutoffs(counts: DataFrame, top_k: int) -> DataFrame:
    """Per language and n-gram size, compute the total count and the cutoff count for the top k."""
    frequency_window = Window.partitionBy("code", "size").orderBy(desc("n"))
    count_histogram = counts.groupBy("code", "size", "n").agg(
        count("*").alias("features")
    )
    return (
        count_histogram.withColumn(
            "fits", F.sum("features").over(frequency_window) <= top_k
        )
        .groupBy("code", "size")
        .agg(
            F.sum(col("n") * col("features")).alias("total"),
            F.min(when(col("fits"), col("n"))).alias("least"),
        )
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    for batch in batches:
        for lang_code in pc.unique(batch["code"]).to_pylist():
            for chunk in iter_text_chunks(
                [batch.filter(pc.equal(batch["code"], lang_code))], 4 * MEGABYTE
            ):
                words = _tokenize_letter_words(chunk["text"])
                word_codes, features, example_idx = _factorize_words(words)
                counts = word_counts = np.bincount(
                    word_codes, minlength=len(example_idx)
                )
                for ngram_size in range(WORD_FEATURE, MAX_NGRAM_SIZE + 1):
                    if ngram_size != WORD_FEATURE:
                        ngrams, word_idx = _extract_char_ngrams(
                            words, example_idx, ngram_size
                        )
                        features, counts = count_by_key(ngrams, word_counts[word_idx])
                    yield {
                        "code": np.full(len(counts), lang_code),
                        "size": np.full(len(counts), ngram_size, np.int32),
                        "feature": features.view(np.int64),
                        "n": counts,
                    }


def _tokenize_letter_words(texts: pa.Array) -> Words:
    """Tokenize into lowercase runs of letters and combining marks; other bytes become spaces."""
    data, offsets = concat_texts(to_utf8_bytes(pc.utf8_lower(texts)))
    raw_bytes = np.frombuffer(data, np.uint8)
    non_ascii_idx = np.flatnonzero(raw_bytes >= 0x80)
    code_points = np.frombuffer(
        raw_bytes[non_ascii_idx].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    codes, unique_points = pd.factorize(code_points)
    categories = np.array(
        [ord(unicodedata.category(chr(point))[0]) for point in unique_points], np.uint8
    )
    categories = np.repeat(
        categories[codes], 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    )
    is_letter = match_byte_class(data, _ASCII_LETTER).copy()
    is_letter[non_ascii_idx] = categories == ord("L")
    mark_idx = non_ascii_idx[categories == ord("M")]
    run_starts, run_lengths = runs(mark_idx - np.arange(len(mark_idx)))
    is_letter[mark_idx] = np.repeat(is_letter[mark_idx[run_starts] - 1], run_lengths)
    return Words.within(np.maximum(raw_bytes * is_letter, ord(" ")).tobytes(), offsets)


def _factorize_words(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a code for each word, and for each code its hash and the index of one occurrence."""
    codes, hashes = pd.factorize(words.prints())
    example_idx = np.empty(len(hashes), np.int64)
    example_idx[codes] = np.arange(len(codes))
    return codes, hashes, example_idx


def _extract_char_ngrams(
    words: Words, selected_idx: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected words' character n-gram hashes, and each one's index in the selection.

    For n-grams of two or more characters, words are padded with a space on either side.
    """
    padding = int(ngram_size > 1)
    starts = words.starts[selected_idx] - padding
    span_lengths = words.ends[selected_idx] + padding + 1 - starts
    positions = concat_ranges(starts, span_lengths)
    word_idx = parent_indices(span_lengths)
    is_char_start = (np.frombuffer(words.data, np.uint8)[positions] & 0xC0) != 0x80
    positions = positions[is_char_start]
    word_idx = word_idx[is_char_start]
    ngram_starts = np.flatnonzero(word_idx[ngram_size:] == word_idx[:-ngram_size])
    return (
        hash_spans(
            words.data, positions[ngram_starts], positions[ngram_starts + ngram_size]
        )
        + np.uint64(ngram_size),
        word_idx[ngram_starts],
    )
