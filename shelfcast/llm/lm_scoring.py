"""Score texts with a log-bilinear language model trained on the corpus itself.

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token. Spark
counts tokens by their 64-bit fingerprint. The network predicts symbols: each frequent word has a
dedicated symbol, and all other words map to a suffix bucket, whose probability is split by smoothed
counts. The model is therefore normalized over the full vocabulary plus one unknown word per bucket.

Training is data-parallel: each partition trains a replica on all of its tokens, and Spark averages
the weight updates.
"""

import copy
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
)

from shelfcast.llm.common.arrays import to_list_array, concat_ranges, runs, sums
from shelfcast.llm.common.batches import (
    BATCH_BYTES,
    MEGABYTE,
    ColumnBatch,
    map_batches,
    make_text_udf,
    iter_text_chunks,
    sanitize_text,
)
from shelfcast.llm.common.words import Words, hash_spans
from shelfcast.llm.log_bilinear import CLASS_SIZE, LogBilinearModel
from shelfcast.session import materialize, enable_skew_split

SMOOTHING = 0.1
END_TOKEN = 0
# Number of suffix buckets. A token's fingerprint modulo this value is a hash of its last three bytes.
NUM_ENDINGS = 1024
# Below this count, a word is modeled better by its suffix bucket than by a dedicated embedding.
MIN_TOKEN_COUNT = 20


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent `tokens` in rank order, their `counts`, and smoothed counts per symbol.

    Symbol ids cover the suffix buckets first, followed by the top `embedded` tokens.
    """

    tokens: pd.Index
    counts: np.ndarray
    embedded: int
    masses: np.ndarray

    def look_up(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's frequency rank (-1 if not in this vocabulary) and symbol id."""
        ranks = self.tokens.get_indexer(tokens)
        has_embedding = (ranks >= 0) & (ranks < self.embedded)
        return ranks, np.where(
            has_embedding, NUM_ENDINGS + ranks, tokens & (NUM_ENDINGS - 1)
        ).astype(np.int32)

    def contexts(
        self, symbols: np.ndarray, offsets: np.ndarray, context_size: int
    ) -> np.ndarray:
        """Return the `context_size` symbols before each symbol, left-padding texts with end tokens."""
        _, (end_symbol,) = self.look_up(np.array([END_TOKEN]))
        contexts = np.empty((len(symbols), context_size), np.int32)
        for lag in range(1, context_size + 1):
            contexts[lag:, lag - 1] = symbols[:-lag]
            contexts[
                concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), lag)), lag - 1
            ] = end_symbol
        return contexts


@dataclass(frozen=True)
class LanguageModel:
    """A bounded-size network and vocabulary, with rare-token counts kept in a DataFrame."""

    network: LogBilinearModel
    vocabulary: Vocabulary
    rare_counts: DataFrame
    train_tokens: int
    distinct_tokens: int


def fit_language_model(
    train_df: DataFrame,
    context_size: int = 3,
    width: int = 16,
    max_symbols: int = 16_384,
    max_listed: int = 500_000,
    epochs: int = 1,
) -> LanguageModel:
    """Count tokens and train on the full `text` of every row. A null text is a single end token.

    The network has at most `max_symbols` symbols, embeddings of dimension `width`, and a window of
    `context_size` tokens. Counts for up to `max_listed` tokens are shipped to the tasks, and the
    rest are joined at scoring time. Unlike the counts, the weights vary slightly with partitioning.
    """
    texts = train_df.select(sanitize_text().alias("text"))
    token_counts = map_batches(texts, _count_tokens, "token long, n long")
    token_counts = materialize(token_counts.groupBy("token").agg(F.sum("n").alias("n")))
    count_histogram = (
        token_counts.groupBy("n")
        .count()
        .orderBy(desc("n"))
        .limit(max_listed + 1)
        .toArrow()
    )
    exceeds_limit = np.cumsum(count_histogram["count"].to_numpy()) > max_listed
    is_frequent = col("n") > int(
        count_histogram["n"].to_numpy()[exceeds_limit].max(initial=0)
    )
    frequent_tokens = (
        token_counts.where(is_frequent)
        .toArrow()
        .sort_by([("n", "descending"), ("token", "ascending")])
    )
    suffix_stats = (
        token_counts.groupBy(pmod("token", NUM_ENDINGS))
        .agg(F.sum("n"), count("*"))
        .toArrow()
    )
    suffix_ids, total_counts, distinct_counts = (
        column.to_numpy() for column in suffix_stats.columns
    )

    tokens = frequent_tokens["token"].to_numpy()
    counts = frequent_tokens["n"].to_numpy()
    num_embedded = min(
        int((counts >= MIN_TOKEN_COUNT).sum()), max_symbols - NUM_ENDINGS
    )
    token_masses = counts[:num_embedded] + SMOOTHING
    suffix_masses = (
        np.bincount(suffix_ids, total_counts + SMOOTHING * distinct_counts, NUM_ENDINGS)
        + SMOOTHING
    )
    suffix_masses -= np.bincount(
        tokens[:num_embedded] % NUM_ENDINGS, token_masses, NUM_ENDINGS
    )
    masses = np.concatenate(
        [suffix_masses, token_masses, np.zeros(-num_embedded % CLASS_SIZE)]
    )
    vocabulary = Vocabulary(pd.Index(tokens), counts, num_embedded, masses)

    network = LogBilinearModel(masses, context_size, width)
    for epoch in range(epochs):
        _train_epoch(texts, vocabulary, network, epoch)
    rare_counts = token_counts.where(~is_frequent)
    return LanguageModel(
        network,
        vocabulary,
        rare_counts,
        int(total_counts.sum()),
        int(distinct_counts.sum()),
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `base_score`, `score` and `perplexity` for each row.

    `score` is the log10 probability of the full text under the model, and `base_score` is the same
    under an add-0.1 smoothed unigram baseline. A null or empty text is a single end token. Rows with
    null or duplicate ids are still scored, and other columns are ignored. Empty input gives empty
    output, and a model trained on an empty corpus treats every token as unknown.
    """
    schema = (
        "n_tokens long, n_rare long, weight double, adjustment double, rare array<long>"
    )
    score_udf = make_text_udf(
        partial(_score_batch, model.vocabulary, model.network), schema, 2 * MEGABYTE
    )
    score_columns = [
        column.alias(name) for name, column in score_udf(sanitize_text()).items()
    ]
    scored_df = docs.select("doc_id", *score_columns)
    scored_df = materialize(scored_df.withColumn("row", monotonically_increasing_id()))
    rare_matches_df = (
        scored_df.select("row", explode("rare").alias("token"))
        .join(enable_skew_split(model.rare_counts), "token")
        .groupBy("row")
        .agg(
            count("*").alias("found"),
            F.sum(log10(col("n") / SMOOTHING + 1)).alias("extra"),
        )
    )
    log_count_sum = col("weight") + coalesce("extra", lit(0.0))
    total_mass = model.train_tokens + SMOOTHING * (model.distinct_tokens + 1)
    return scored_df.join(rare_matches_df, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_tokens") - col("n_rare") + coalesce("found", lit(0))).alias("n_known"),
        (log_count_sum - col("n_tokens") * math.log10(total_mass)).alias("base_score"),
        (log_count_sum + col("adjustment")).alias("score"),
        F.pow(10.0, -(log_count_sum + col("adjustment")) / col("n_tokens")).alias(
            "perplexity"
        ),
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the tokens of all texts as one flat array, with the offsets delimiting each text."""
    words = Words.of(texts, lower=True)
    suffix_hashes = hash_spans(
        words.data, np.maximum(words.starts, words.ends - 3), words.ends
    )
    suffix_mask = np.uint64(NUM_ENDINGS - 1)
    tokens = ((words.prints() & ~suffix_mask) | (suffix_hashes & suffix_mask)).view(
        np.int64
    )
    return np.insert(tokens, words.bounds[1:], END_TOKEN), words.bounds + np.arange(
        len(words.bounds)
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    for batch in iter_text_chunks(batches, BATCH_BYTES):
        tokens = np.concatenate(
            [_tokenize(chunk["text"])[0] for chunk in iter_text_chunks([batch])]
        )
        tokens.sort()
        run_starts, run_lengths = runs(tokens)
        yield {"token": tokens[run_starts], "n": run_lengths}


def _train_epoch(
    texts: DataFrame, vocabulary: Vocabulary, network: LogBilinearModel, epoch: int
) -> None:
    """Update each weight row with the replicas' mean delta, weighted by summed squared gradients."""
    weight_columns = [f"w{index}" for index in range(network.weights.shape[1])]
    schema = ", ".join(
        ["row long", *(f"{name} float" for name in ["evidence", *weight_columns])]
    )
    deltas_df = map_batches(
        texts, partial(_train_replica, vocabulary, network, epoch), schema
    )
    weighted_means = [
        F.sum(col(name) * col("evidence")) / F.sum("evidence")
        for name in weight_columns
    ]
    rows, *mean_deltas = (
        c.to_numpy()
        for c in deltas_df.groupBy("row").agg(*weighted_means).toArrow().columns
    )
    network.weights[rows] += np.column_stack(mean_deltas).astype(np.float32)


def _train_replica(
    vocabulary: Vocabulary,
    network: LogBilinearModel,
    epoch: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[ColumnBatch]:
    replica = copy.deepcopy(network)
    grad_sq_sums = np.zeros(len(network.weights), np.float32)
    rng = np.random.default_rng([epoch, TaskContext.get().partitionId()])
    for chunk in iter_text_chunks(batches, 2 * MEGABYTE):
        tokens, offsets = _tokenize(chunk["text"])
        _, symbols = vocabulary.look_up(tokens)
        contexts = vocabulary.contexts(symbols, offsets, network.context)
        replica.train(contexts, symbols, grad_sq_sums, rng)
    updated_rows = np.flatnonzero(grad_sq_sums)
    deltas = (replica.weights - network.weights)[updated_rows]
    delta_columns = {f"w{index}": column for index, column in enumerate(deltas.T)}
    yield {"row": updated_rows, "evidence": grad_sq_sums[updated_rows]} | delta_columns


def _score_batch(
    vocabulary: Vocabulary, network: LogBilinearModel, texts: pa.Array
) -> ColumnBatch:
    """Compute partial scores per text, treating `rare` tokens as unknown until their counts are joined."""
    tokens, offsets = _tokenize(texts)
    ranks, symbols = vocabulary.look_up(tokens)
    is_rare = ranks < 0
    counts = np.zeros(len(tokens))
    counts[~is_rare] = vocabulary.counts[ranks[~is_rare]]
    log_ratios = network.lifts(
        vocabulary.contexts(symbols, offsets, network.context), symbols
    )
    log_normalizer = np.diff(offsets) * math.log10(vocabulary.masses.sum())
    return {
        "n_tokens": np.diff(offsets),
        "n_rare": sums(is_rare, offsets),
        "weight": sums(np.log10(counts + SMOOTHING), offsets),
        "adjustment": sums(log_ratios, offsets) / math.log(10) - log_normalizer,
        "rare": to_list_array(tokens[is_rare], sums(is_rare, offsets)),
    }
