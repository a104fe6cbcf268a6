"""Toxicity scores from a factorization machine over hashed terms (Rendle, 2010).

Each term has a linear weight and a latent vector, and every pair of terms in a text adds the dot
product of their vectors. This captures interactions that a linear model cannot, such as an insult
scoring higher together with the mention of a group than either does alone.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, log, when, xxhash64

from shelfcast.llm.common.arrays import (
    sizes_to_offsets,
    to_list_array,
    parent_indices,
    concat_ranges,
    runs,
    sums,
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
from shelfcast.llm.common.tables import uniform
from shelfcast.llm.common.words import ALPHANUMERIC, Words, hash_spans
from shelfcast.session import materialize

HASH_BITS = 24
# Word prefixes of these lengths are terms too, so the model generalizes across inflected forms.
STEM_BYTES = (4, 6)
MIN_DOC_FREQUENCY = 3

TRAINING_STEPS = 400
BATCH_SIZE = 128
LEARNING_RATE = 0.7
FACTOR_LEARNING_RATE = 0.1
SPARSITY = 0.03
FACTOR_DECAY = 0.3


@dataclass(frozen=True)
class Features:
    """A CSR sparse matrix: text t has `values[bounds[t]:bounds[t + 1]]` in those `columns`."""

    columns: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, terms: pd.Index) -> "Features":
        """Compute length-normalized log frequencies of the `terms` in each text."""
        text_idx, term_hashes, word_counts = _extract_hashed_terms(texts)
        col_idx = terms.get_indexer(term_hashes)
        text_idx, col_idx, term_freqs = _count_term_frequencies(
            text_idx[col_idx >= 0], col_idx[col_idx >= 0]
        )
        values = np.log1p(term_freqs) * (1 + word_counts[text_idx] / 50) ** -0.35
        return cls(
            col_idx, values, np.searchsorted(text_idx, np.arange(len(texts) + 1))
        )

    def take(self, texts: np.ndarray) -> "Features":
        """Select the rows at the given text indices."""
        sizes = self.bounds[texts + 1] - self.bounds[texts]
        entry_idx = concat_ranges(self.bounds[texts], sizes)
        return Features(
            self.columns[entry_idx].astype(np.intp),
            self.values[entry_idx],
            sizes_to_offsets(sizes),
        )


@dataclass
class FactorizationMachine:
    """A model with a `bias`, plus a weight and a column of `factors` for each hashed term."""

    terms: pd.Index
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, texts: pa.Array) -> ColumnBatch:
        """Return the probability that each text is toxic."""
        return {"score": self.forward(Features.of(texts, self.terms))[0]}

    def forward(self, x: Features) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the probabilities and the per-text factor sums used for pairwise interactions."""
        factor_sums = [
            sums(factor[x.columns] * x.values, x.bounds) for factor in self.factors
        ]
        self_interactions = (self.factors**2).sum(axis=0)[x.columns] * x.values / 2
        unary_logits = sums(
            (self.weights[x.columns] - self_interactions) * x.values, x.bounds
        )
        logits = (
            self.bias
            + unary_logits
            + sum(factor_sum**2 for factor_sum in factor_sums) / 2
        )
        return (1 + np.tanh(logits / 2)) / 2, factor_sums

    def train(self, x: Features, labels: np.ndarray, rng: np.random.Generator) -> None:
        """Minimize log loss with Adagrad, using an L1 penalty on weights and L2 decay on factors.

        Both penalties scale with the standard error of a mean over the examples, which prunes
        spurious patterns. As in NBSVM (Wang and Manning, 2012), a term with a higher log odds
        ratio is penalized less, so a few examples are enough to learn a rare insult.
        """
        penalty_scale = 1 / math.sqrt(len(labels))
        num_terms = len(self.terms)
        bias_sq_grad = 1e-2
        weight_sq_grads = np.full(num_terms, 1e-5)
        factor_sq_grads = np.full(num_terms, 1e-5)
        grad_sums = np.zeros(num_terms)
        term_log_odds = _compute_term_log_odds(x, labels, num_terms)
        for step in range(1, TRAINING_STEPS + 1):
            batch_idx = rng.integers(len(labels), size=BATCH_SIZE)
            x_batch = x.take(batch_idx)
            probs, factor_sums = self.forward(x_batch)
            errors = (probs - labels[batch_idx]) / BATCH_SIZE
            text_idx = parent_indices(np.diff(x_batch.bounds))
            entry_grads = errors[text_idx] * x_batch.values

            bias_sq_grad += errors.sum() ** 2
            self.bias -= LEARNING_RATE * errors.sum() / math.sqrt(bias_sq_grad)

            # Dual averaging: a weight stays at 0 until its cumulative gradient exceeds the penalty.
            weight_grads = np.bincount(x_batch.columns, entry_grads, num_terms)
            grad_sums += weight_grads
            weight_sq_grads += weight_grads**2
            excess = np.maximum(
                term_log_odds * np.abs(grad_sums) - step * SPARSITY * penalty_scale, 0
            )
            self.weights = (
                -LEARNING_RATE * np.sign(grad_sums) * excess / np.sqrt(weight_sq_grads)
            )

            factor_grads = -self.factors * np.bincount(
                x_batch.columns, entry_grads * x_batch.values, num_terms
            )
            for factor_grad, factor_sum in zip(factor_grads, factor_sums):
                factor_grad += np.bincount(
                    x_batch.columns, entry_grads * factor_sum[text_idx], num_terms
                )
            factor_sq_grads += (factor_grads**2).sum(axis=0)
            step_sizes = FACTOR_LEARNING_RATE / np.sqrt(factor_sq_grads)
            self.factors = (self.factors - step_sizes * factor_grads) / (
                1 + step_sizes * FACTOR_DECAY * penalty_scale
            )


def fit_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    rank: int = 8,
    max_per_label: int = 10_000,
    max_terms: int = 4096,
) -> FactorizationMachine:
    """Train on the `text` of the documents whose `doc_id` has `toxic` 0 or 1 in `labels_df`.

    A label with more than `max_per_label` ids is downsampled to that size by hash, and the bias is
    corrected for the sampling. At most `max_terms` terms are selected in Spark, and only the
    examples' counts of those terms are collected to the driver. `rank` is the dimension of the
    latent vectors, and 0 gives a linear model.

    Null ids and labels are ignored, an id with both labels is toxic, and duplicate ids or texts
    count once. With no examples, every text gets the same low score.
    """
    examples_df, log_odds_shift = _sample_training_examples(
        docs_df, labels_df, max_per_label
    )
    terms = _select_terms(examples_df, max_terms)
    featurize = make_text_udf(
        partial(_to_sparse_features, terms), "columns array<int>, values array<float>"
    )
    table = examples_df.withColumns(featurize("text")).drop("text").toArrow()
    columns, values = (table[name].combine_chunks() for name in ("columns", "values"))
    x = Features(
        as_numpy(columns.values), as_numpy(values.values), as_numpy(columns.offsets)
    )
    order = np.argsort(table["digest"].to_numpy())
    labels = table["toxic"].to_numpy()[order]

    rng = np.random.default_rng(0)
    model = FactorizationMachine(
        terms,
        math.log((labels.sum() + 0.1) / (len(labels) - labels.sum() + 0.9)),
        np.zeros(len(terms)),
        rng.normal(0, 0.02, (rank, len(terms))),
    )
    if len(labels):
        model.train(x.take(order), labels, rng)
    model.bias += log_odds_shift
    return model


def score_toxicity(
    docs_df: DataFrame, model: FactorizationMachine, threshold: float = 0.3
) -> DataFrame:
    """Add a `score` in [0, 1] for the full `text`, and `predicted`, 1 if `score >= threshold`.

    A null or empty text is scored by the bias alone. Duplicate rows get identical results, existing
    `score` and `predicted` columns are overwritten, and an empty input gives an empty result.
    """
    score = make_text_udf(model.score, "score double")(sanitize_text())["score"]
    return docs_df.withColumns(
        {"score": score, "predicted": (score >= threshold).cast("int")}
    )


def _sample_training_examples(
    docs_df: DataFrame, labels_df: DataFrame, max_per_label: int
) -> tuple[DataFrame, float]:
    """Sample distinct labeled texts and return them with the log odds correction for sampling."""
    valid_labels_df = labels_df.where(
        col("doc_id").isNotNull() & col("toxic").cast("int").isin(0, 1)
    )
    valid_labels_df = valid_labels_df.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int")).alias("toxic")
    )
    label_counts = dict(valid_labels_df.groupBy("toxic").count().collect())
    sample_rates = [
        min(1.0, max_per_label / label_counts.get(label, 1)) for label in (0, 1)
    ]
    sampled_df = valid_labels_df.where(
        uniform("doc_id") < lit(sample_rates)[col("toxic")]
    )
    examples_df = (
        docs_df.select("doc_id", sanitize_text().alias("text"))
        .join(broadcast(sampled_df), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .withColumn("digest", xxhash64("text"))
    )
    return materialize(examples_df), math.log(sample_rates[0] / sample_rates[1])


def _select_terms(examples_df: DataFrame, max_terms: int) -> pd.Index:
    """Select the most informative terms, plus the most frequent, whose interactions may matter."""
    label_counts = dict(examples_df.groupBy("toxic").count().collect())
    toxic_rate = (label_counts.get(1, 0) + 0.5) / (sum(label_counts.values()) + 1)
    counts_df = map_batches(
        examples_df, _count_doc_frequencies, "term long, texts long, toxic long"
    )
    counts_df = counts_df.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in ("texts", "toxic"))
    )
    counts_df = materialize(counts_df.where(col("texts") >= MIN_DOC_FREQUENCY))

    def g_test_term(observed: Column, expected: Column) -> Column:
        return when(observed > 0, observed * log(observed / expected)).otherwise(0.0)

    doc_freq = col("texts")
    toxic_freq = col("toxic")
    g_score = g_test_term(toxic_freq, doc_freq * toxic_rate) + g_test_term(
        doc_freq - toxic_freq, doc_freq * (1 - toxic_rate)
    )
    informative_df = counts_df.orderBy(g_score.desc(), "term").limit(
        max_terms - max_terms // 4
    )
    frequent_df = counts_df.orderBy(doc_freq.desc(), "term").limit(max_terms // 4)
    return pd.Index(
        np.unique(informative_df.union(frequent_df).toArrow()["term"].to_numpy())
    )


def _compute_term_log_odds(x: Features, labels: np.ndarray, terms: int) -> np.ndarray:
    """Compute each term's toxic log odds ratio minus its standard error, on top of a floor."""
    toxic_rate = (labels.sum() + 0.5) / (len(labels) + 1)
    toxic_counts, clean_counts = (
        np.bincount(
            x.columns[np.repeat(labels == label, np.diff(x.bounds))], minlength=terms
        )
        + 2 * prior
        for label, prior in ((1, toxic_rate), (0, 1 - toxic_rate))
    )
    log_odds_ratio = np.log(toxic_counts / clean_counts * (1 - toxic_rate) / toxic_rate)
    return 0.3 + np.maximum(log_odds_ratio - toxic_counts**-0.5, 0)


def _extract_hashed_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index and hash of every word and stem, and the word count of each text."""
    words = Words.of(pc.utf8_lower(texts), ALPHANUMERIC)
    text_idx = words.texts()
    word_lengths = words.ends - words.starts
    text_idx_parts = [text_idx]
    hash_parts = [words.prints()]
    for stem_length in STEM_BYTES:
        long_word_idx = np.flatnonzero(word_lengths > stem_length)
        text_idx_parts.append(text_idx[long_word_idx])
        hash_parts.append(
            ~hash_spans(
                words.data,
                words.starts[long_word_idx],
                words.starts[long_word_idx] + stem_length,
            )
        )
    term_hashes = np.concatenate(hash_parts) >> np.uint64(64 - HASH_BITS)
    return np.concatenate(text_idx_parts), term_hashes.view(np.int64), words.counts


def _count_term_frequencies(
    text_idx: np.ndarray, term_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (text, term) pairs and the count of each."""
    pairs = np.sort((text_idx << HASH_BITS) | term_ids)
    run_starts, counts = runs(pairs)
    return (
        pairs[run_starts] >> HASH_BITS,
        pairs[run_starts] & ((1 << HASH_BITS) - 1),
        counts,
    )


def _count_doc_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    for chunk in iter_text_chunks(batches, 4 * MEGABYTE):
        text_idx, term_hashes, _ = _count_term_frequencies(
            *_extract_hashed_terms(chunk["text"])[:2]
        )
        codes, unique_terms = pd.factorize(term_hashes)
        toxic_counts = np.bincount(
            codes[as_numpy(chunk["toxic"])[text_idx] == 1], minlength=len(unique_terms)
        )
        yield {"term": unique_terms, "texts": np.bincount(codes), "toxic": toxic_counts}


def _to_sparse_features(terms: pd.Index, texts: pa.Array) -> ColumnBatch:
    x = Features.of(texts, terms)
    sizes = np.diff(x.bounds)
    return {
        "columns": to_list_array(x.columns.astype(np.int32), sizes),
        "values": to_list_array(x.values.astype(np.float32), sizes),
    }
