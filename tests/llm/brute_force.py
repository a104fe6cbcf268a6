"""Brute-force reference implementations of the corpus operators."""

import hashlib
import math
import re
import string
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(ASCII_LOWERCASE_TABLE if lower else {}),
    )


def alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        (text or "").translate(ASCII_LOWERCASE_TABLE),
    )


def grams(tokens: list[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(tokens[start : start + n]) for start in range(len(tokens) - n + 1)]


def remove_repeated_windows(
    texts: list[str | None], window_size: int
) -> list[list[str]]:
    """Return each text's words after removing those covered by a repeated n-gram."""
    tokenized = [words(text) for text in texts]
    ngram_counts = Counter(
        ngram for tokens in tokenized for ngram in grams(tokens, window_size)
    )
    deduplicated = []
    for tokens in tokenized:
        repeat_starts = [
            start
            for start, ngram in enumerate(grams(tokens, window_size))
            if ngram_counts[ngram] > 1
        ]
        covered = {
            start + offset for start in repeat_starts for offset in range(window_size)
        }
        deduplicated.append([word for i, word in enumerate(tokens) if i not in covered])
    return deduplicated


def find_benchmark_hits(
    texts: list[str | None], items: list[tuple], window_size: int
) -> list[dict[str, set[int]]]:
    """For each text, map benchmark item IDs to the word positions covered by their n-grams."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if tokens := alphanumeric_words(text):
            for ngram in grams(tokens, min(window_size, len(tokens))):
                item_ids_by_ngram[ngram].add("" if item_id is None else str(item_id))
    ngram_sizes = {len(ngram) for ngram in item_ids_by_ngram}
    hits = []
    for tokens in map(alphanumeric_words, texts):
        covered = defaultdict(set)
        for size in ngram_sizes:
            for start, ngram in enumerate(grams(tokens, size)):
                for item_id in item_ids_by_ngram.get(ngram, ()):
                    covered[item_id].update(range(start, start + size))
        hits.append(dict(covered))
    return hits


def links(
    texts: list[str | None], shingle_size: int = 5
) -> dict[tuple[int, int], Fraction]:
    """Return the pairs of text indices with a Jaccard similarity of at least 0.8."""
    tokenized = [words(text, lower=True) for text in texts]
    shingle_sets = [
        set(grams(tokens, shingle_size) or [tuple(tokens)]) for tokens in tokenized
    ]
    similar_pairs = {}
    for (left, a), (right, b) in combinations(enumerate(shingle_sets), 2):
        if 5 * min(len(a), len(b)) >= 4 * max(len(a), len(b)):
            overlap = len(a & b)
            if (jaccard := Fraction(overlap, len(a) + len(b) - overlap)) >= Fraction(
                4, 5
            ):
                similar_pairs[left, right] = jaccard
    return similar_pairs


def groups(num_nodes: int, edges) -> list[frozenset[int]]:
    """Return the connected component of each node."""
    components = [{node} for node in range(num_nodes)]
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            for node in components[right]:
                components[node] = components[left]
    return [frozenset(component) for component in components]


def find_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Return validated matches of the four strict PII patterns, ordered by type and offset."""

    def is_valid(pii_type: str, match: str) -> bool:
        digits = [int(char) for char in match if char in string.digits]
        if pii_type == "ip":
            return all(float(octet) <= 255 for octet in match.split("."))
        if pii_type == "card":
            luhn_terms = [
                digit * (1 + i % 2) for i, digit in enumerate(reversed(digits))
            ]
            return (
                13 <= len(digits) <= 19
                and sum(x - 9 * (x > 9) for x in luhn_terms) % 10 == 0
            )
        return pii_type == "email" or 9 <= len(digits) <= 15

    return [
        (pii_type, *match.span())
        for pii_type, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(pii_type, match[0])
    ]


def unigram_scores(
    training_texts: list[str | None], texts: list[str | None]
) -> list[tuple]:
    """Return each text's token count, in-vocabulary count and add-0.1 smoothed log10 probability."""
    counts = Counter(
        token for text in training_texts for token in [*words(text, lower=True), None]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    scores = []
    for text in texts:
        token_counts = [counts[token] for token in [*words(text, lower=True), None]]
        log_prob = sum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        scores.append(
            (len(token_counts), sum(count > 0 for count in token_counts), log_prob)
        )
    return scores


def top_matches(rows: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    """Return (query ID, rank, ID, score) for each query's top k by quantized inner product."""

    def quantize_valid_vectors(records: list[tuple]) -> set[tuple]:
        return {
            (key, tuple(math.floor(256 * x) for x in vector))
            for key, vector in records
            if key is not None and vector is not None
            if all(x is not None and math.isfinite(x) for x in vector)
        }

    candidates = quantize_valid_vectors(rows)
    matches_by_query = defaultdict(list)
    for query_id, query in quantize_valid_vectors(queries):
        for key, vector in candidates:
            if key != query_id:
                matches_by_query[query_id].append(
                    (-sum(x * y for x, y in zip(query, vector)), key)
                )
    return sorted(
        (query_id, rank, key, -neg_score)
        for query_id, matches in matches_by_query.items()
        for rank, (neg_score, key) in enumerate(sorted(matches)[:k], 1)
    )
