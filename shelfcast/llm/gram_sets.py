"""Word n-gram set operations: MinHash band hashes, pairwise intersection sizes and centroids."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shelfcast.llm.common.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    mix64,
    to_list_array,
    parent_indices,
    concat_ranges,
    runs,
)
from shelfcast.llm.common.batches import ColumnBatch
from shelfcast.llm.common.words import Words, hash_ngrams

DENSE_COLUMNS = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """The Jaccard threshold at which two texts are linked, and the target recall for such pairs.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than `words` words
    is a single n-gram, so all texts without words, including null, are equal. A pair at exactly
    `threshold` becomes a candidate with probability `recall`; more similar pairs are more likely to.
    """

    words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 192

    def banding(self) -> tuple[int, int]:
        """Return the (bands, rows) with the most rows that meets `recall` within `max_hashes`."""
        for rows in range(self.max_hashes, 0, -1):
            miss_probability = 1 - self.threshold**rows
            for bands in range(1, self.max_hashes // rows + 1):
                if miss_probability**bands <= 1 - self.recall:
                    return bands, rows
        raise ValueError(
            f"{self.max_hashes} hashes can't reach a recall of {self.recall}."
        )

    def grams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of n-gram hashes, including duplicates, and the count per text."""
        words = Words.of(texts, lower=True)
        offsets = words.bounds + self.words * np.arange(len(words.bounds))
        padded_hashes = np.zeros(offsets[-1], np.uint64)
        padded_hashes[concat_ranges(offsets[:-1], words.counts)] = words.prints()
        counts = np.maximum(words.counts - self.words + 1, 1)
        return (
            hash_ngrams(padded_hashes, self.words)[concat_ranges(offsets[:-1], counts)],
            counts,
        )

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct n-gram hashes of each text."""
        ngrams, counts = self.grams(texts)
        sorted_ngrams = map(np.sort, np.split(ngrams, np.cumsum(counts)[:-1]))
        return [text_ngrams[runs(text_ngrams)[0]] for text_ngrams in sorted_ngrams]


def band_hashes(
    similarity: SimilarityConfig, bands: int, rows: int, texts: pa.Array
) -> ColumnBatch:
    """Compute one hash per band of `rows` MinHash values for each text."""
    ngrams, counts = similarity.grams(texts)
    values = ngrams.astype(np.uint32) | 1
    offsets = sizes_to_offsets(counts)[:-1]
    # Multiplying by an odd number permutes the odd 32-bit numbers.
    multipliers = (
        mix64(np.arange(1, bands * rows + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    permuted = np.empty_like(values)
    hashes = np.repeat(np.arange(bands, dtype=np.uint64)[:, None], len(texts), axis=1)
    for index, multiplier in enumerate(multipliers):
        min_hashes = np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), offsets
        )
        hashes[index // rows] = hashes[index // rows] * GOLDEN_GAMMA + min_hashes
    return {
        "bands": to_list_array(
            mix64(hashes.T.ravel()).view(np.int64), np.full(len(texts), bands)
        )
    }


def centre(similarity: SimilarityConfig, texts: pa.Array) -> bytes:
    """Return the centroid: the n-grams that occur in more than half of the texts.

    Near-duplicates are closer to the centroid than to each other.
    """
    ngrams, doc_freqs = np.unique(
        np.concatenate(similarity.sets(texts)), return_counts=True
    )
    return ngrams[2 * doc_freqs > len(texts)].tobytes()


def against_centre(
    similarity: SimilarityConfig, texts: pa.Array, centres: pa.Array
) -> ColumnBatch:
    """Compare each text with its centroid.

    `in_core` is true if the text is within half the maximum Jaccard distance of the centroid, and
    `others` lists its n-grams that are not in the centroid.

    A text's prefix has one more n-gram than a linked text may be missing, so under any global
    n-gram order the prefixes of linked texts overlap (Chaudhuri et al., 2006). With the centroid's
    n-grams ordered last, `surplus` is the number of `others` beyond the prefix. It is negative if
    the prefix includes centroid n-grams.
    """
    in_core, extra_ngrams, surplus = [], [], []
    for text_ngrams, centroid_bytes in zip(similarity.sets(texts), centres.to_pylist()):
        centroid = np.frombuffer(centroid_bytes, np.uint64)
        difference = np.setdiff1d(text_ngrams, centroid, assume_unique=True)
        distance = 1 - (len(text_ngrams) - len(difference)) / (
            len(centroid) + len(difference)
        )
        in_core.append(2 * distance < 1 - similarity.threshold - 1e-9)
        max_missing = math.floor((1 - similarity.threshold) * len(text_ngrams) + 1e-6)
        extra_ngrams.append(difference.view(np.int64))
        surplus.append(len(difference) - max_missing - 1)
    extra_array = to_list_array(
        np.concatenate(extra_ngrams), np.array([len(ngrams) for ngrams in extra_ngrams])
    )
    return {"in_core": in_core, "others": extra_array, "surplus": surplus}


def overlaps(
    ngrams: np.ndarray, counts: np.ndarray, num_left: int, num_right: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the matrix of pairwise intersection sizes and each text's distinct n-gram count.

    The matrix pairs each of the first `num_left` texts with each later text in the last
    `num_right`. Frequent n-grams are counted by matrix multiplication, and the rest pair by pair.
    """
    order = np.argsort(ngrams, kind="stable")
    ngrams = ngrams[order]
    text_idx = parent_indices(counts)[order]
    distinct_idx, _ = runs(ngrams, text_idx)
    ngrams = ngrams[distinct_idx]
    text_idx = text_idx[distinct_idx]
    num_texts = len(counts)
    right_offset = len(counts) - num_right
    intersections = np.zeros((num_left, num_right), np.int32)

    run_starts, doc_freqs = runs(ngrams)
    max_sparse_freq = max(2, math.isqrt(num_texts))
    frequent = np.flatnonzero(doc_freqs > max_sparse_freq)
    for start in range(0, len(frequent), DENSE_COLUMNS):
        chunk = frequent[start : start + DENSE_COLUMNS]
        incidence = np.zeros((num_texts, len(chunk)), np.float32)
        incidence[
            text_idx[concat_ranges(run_starts[chunk], doc_freqs[chunk])],
            parent_indices(doc_freqs[chunk]),
        ] = 1
        intersections += (incidence[:num_left] @ incidence[right_offset:].T).astype(
            np.int32
        )

    remaining = np.repeat(
        np.where(doc_freqs > max_sparse_freq, 0, run_starts + doc_freqs), doc_freqs
    ) - np.arange(len(text_idx))
    active = np.flatnonzero((remaining > 1) & (text_idx < num_left))
    step = 1
    while len(active):
        left = text_idx[active]
        right = text_idx[active + step] - right_offset
        np.add.at(
            intersections.ravel(), (left * num_right + right)[right >= 0], np.int32(1)
        )
        step += 1
        active = active[remaining[active] > step]
    return intersections, np.bincount(text_idx, minlength=num_texts).astype(np.int32)
