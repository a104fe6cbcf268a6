"""Tokenization, candidate segment generation and span-level features for PII detection.

A token is an alphanumeric run or any other single non-whitespace character. A candidate spans up to
`MAX_SEGMENT_TOKENS` tokens on one line and must contain a cue, since no PII type is detected
without one: a digit, an at sign, a spelled-out "at" or "dot", or a capitalized word after a title.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from shelfcast.llm.common.arrays import GOLDEN_GAMMA, sizes_to_offsets, mix64, sums
from shelfcast.llm.common.words import (
    ALPHANUMERIC,
    NOT_SPACE,
    Words,
    make_byte_class,
    hash_spans,
    match_byte_class,
    concat_texts,
)

MAX_SEGMENT_TOKENS = 16
FEATURE_HASH_BITS = 17

TITLES = ("mr", "mrs", "ms", "miss", "dr", "prof", "herr", "frau", "mme", "sr", "sra")
# Matches every text that contains a cue, so non-matching texts can skip tokenization.
CUE_PREFILTER_PATTERN = (
    rf"(?i)[0-9@]|[\[(]\W*at|(?:^|[^a-z])(?:dot|name|{'|'.join(TITLES)})(?:[^a-z]|$)"
)

DIGITS, LOWER, CAPITAL, UPPER, HEX, MIXED = range(1, 7)
JOINED, SPACED, NEW_LINE = range(3)

_DIGIT = make_byte_class(rb"[0-9]")
_UPPER = make_byte_class(rb"[A-Z]")
_HEX = make_byte_class(rb"[0-9A-Fa-f]")
_LINE_END = make_byte_class(rb"[\n\r]")
_LUHN_DOUBLED_DIGITS = np.array([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])


class Tokens:
    """A tokenized batch of texts. The tokens of text t are at indices `bounds[t]:bounds[t + 1]`."""

    def __init__(self, texts: list[str]):
        data, self.offsets = concat_texts([_to_aligned_ascii(text) for text in texts])
        raw_bytes = np.frombuffer(data, np.uint8)
        is_non_space = match_byte_class(data, NOT_SPACE)
        is_alnum = match_byte_class(data, ALPHANUMERIC)
        continues_token = is_alnum[1:] & is_alnum[:-1]
        self.starts = starts = np.flatnonzero(is_non_space[1:] & ~continues_token) + 1
        self.ends = np.flatnonzero(is_non_space[:-1] & ~continues_token) + 1
        self.bounds = np.searchsorted(starts, self.offsets)

        def count_per_token(byte_class: bytes) -> np.ndarray:
            return sums(
                match_byte_class(data, byte_class), np.append(starts, len(data))
            )

        sizes = self.ends - starts
        n_digits = count_per_token(_DIGIT)
        n_upper = count_per_token(_UPPER)
        self._is_word = is_alnum[starts]
        self._form = np.select(
            [
                ~self._is_word,
                n_digits == sizes,
                (n_digits > 0) & (count_per_token(_HEX) == sizes),
                n_digits > 0,
            ],
            [raw_bytes[starts].astype(np.int64) + 8, DIGITS, HEX, MIXED],
            np.select([n_upper == 0, n_upper == sizes], [LOWER, UPPER], CAPITAL),
        )
        size_bucket = np.digitize(sizes, [5, 10, 16, 24])
        size_class = np.where(n_digits == sizes, sizes.clip(max=20), size_bucket)
        self._shape = self._form + 256 * size_class * (n_digits > 0)
        # Identify numbers by their shape, and mixed alphanumeric tokens by a hash of their prefix.
        hash_ends = np.where(n_digits > 0, np.minimum(starts + 4, self.ends), self.ends)
        word_hashes = hash_spans(data.lower(), starts, hash_ends).view(np.int64)
        self._word = np.where(
            np.isin(self._form, [DIGITS, HEX]), self._shape, word_hashes
        )

        gap = np.append(
            np.where(starts > np.roll(self.ends, 1), SPACED, JOINED), NEW_LINE
        )
        gap[
            np.searchsorted(starts, np.flatnonzero(match_byte_class(data, _LINE_END)))
        ] = NEW_LINE
        gap[self.bounds] = NEW_LINE
        self._gap = gap
        self._line = np.cumsum(gap == NEW_LINE)
        self._word_before = np.append(-1, np.flatnonzero(self._is_word))[
            sizes_to_offsets(self._is_word)
        ]

        digit_values = raw_bytes[match_byte_class(data, _DIGIT)] - ord("0")
        is_odd = np.arange(len(digit_values)) % 2 == 1
        luhn_terms = [
            np.where(doubled, _LUHN_DOUBLED_DIGITS[digit_values], digit_values)
            for doubled in (~is_odd, is_odd)
        ]
        self._luhn = np.array([sizes_to_offsets(terms) for terms in luhn_terms])
        leading_value = sum(
            (raw_bytes[starts + i].astype(np.int64) - 48) * 10 ** (2 - i)
            for i in range(3)
        )
        per_token_counts = {
            "digits": n_digits,
            "letters": self._is_word & (n_digits < sizes),
            "over_255": (self._form == DIGITS)
            & ((sizes > 3) | ((sizes == 3) & (leading_value > 255))),
            "spaces": gap[:-1] == SPACED,
            "cues": self._cues(n_digits > 0),
            **{symbol: self._is_sign(symbol) for symbol in "@.:-"},
        }
        self._totals = {
            name: sizes_to_offsets(counts) for name, counts in per_token_counts.items()
        }

    def candidates(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the candidates' start tokens, exclusive ends and hashed features for each length."""
        cue_cumsum = self._totals["cues"]
        lookahead_cumsum = cue_cumsum[
            np.minimum(
                np.arange(len(self.starts)) + MAX_SEGMENT_TOKENS, len(self.starts)
            )
        ]
        first = np.flatnonzero(
            (lookahead_cumsum > cue_cumsum[:-1]) & (self._is_word | self._is_sign("+("))
        )
        shape_hash, coarse_hash = np.zeros((2, len(first)), np.int64)
        for length in range(1, MAX_SEGMENT_TOKENS + 1):
            same_line = self._line[first + length - 1] == self._line[first]
            first, last = first[same_line], first[same_line] + length - 1
            gap = self._gap[last] * (length > 1)
            shape_hash = _combine_hashes(shape_hash[same_line], self._shape[last], gap)
            coarse_hash = _combine_hashes(
                coarse_hash[same_line], np.maximum(self._form[last], MIXED), gap
            )
            is_valid = self._is_word[last] & (cue_cumsum[last + 1] > cue_cumsum[first])
            start, end = first[is_valid], last[is_valid] + 1
            yield start, end, self._features(
                start, end, shape_hash[is_valid], coarse_hash[is_valid]
            )

    def locate(self, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each segment's text index and its start and end code point offsets in that text."""
        text_idx = np.searchsorted(self.bounds, first, "right") - 1
        offset = self.offsets[text_idx]
        return text_idx, self.starts[first] - offset, self.ends[end - 1] - offset

    def _features(
        self,
        first: np.ndarray,
        end: np.ndarray,
        shape_hash: np.ndarray,
        coarse_hash: np.ndarray,
    ) -> np.ndarray:
        counts = {
            name: cumsum[end] - cumsum[first] for name, cumsum in self._totals.items()
        }
        spaces = counts["spaces"] - (self._gap[first] == SPACED)
        digits = counts["digits"].clip(max=24)
        letters = counts["letters"].clip(max=5)
        digit_start = self._totals["digits"][first]
        digit_end = self._totals["digits"][end]
        checksum = (
            self._luhn[digit_end % 2, digit_end]
            - self._luhn[digit_end % 2, digit_start]
        ) % 10

        def get_context(values: np.ndarray, token_idx: np.ndarray) -> np.ndarray:
            same_line = self._line.take(token_idx, mode="clip") == self._line[first]
            return np.where(
                same_line & (token_idx >= 0), values.take(token_idx, mode="clip"), 0
            )

        # A neighbour is joined if no whitespace separates it from the segment, and chained if it is
        # also joined to a word on its other side.
        joined_left = self._gap[first] == JOINED
        joined_right = self._gap[end] == JOINED
        chained_left = joined_left & (get_context(self._gap, first - 1) == JOINED)
        chained_right = joined_right & (get_context(self._gap, end + 1) == JOINED)
        chained_left &= get_context(self._is_word, first - 2) > 0
        chained_right &= get_context(self._is_word, end + 1) > 0
        prev_word = self._word_before[first]
        features = [
            (0 * first,),
            (shape_hash,),
            (coarse_hash,),
            (digits, letters > 0),
            (spaces, letters, digits > 0),
            (counts["@"].clip(max=2), counts["."] > 0, spaces > 0),
            (
                counts["."],
                counts[":"],
                counts["-"],
                counts["over_255"] > 0,
                letters > 0,
            ),
            ((checksum == 0) & (digits >= 13), letters > 0),
            (self._shape[first], end - first == 1),
            (self._shape[end - 1], (end - first > 1) & (self._gap[end - 1] == SPACED)),
            (self._word[first],),
            (self._word[end - 1],),
            (chained_left, joined_left * get_context(self._form, first - 1)),
            (chained_right, joined_right * get_context(self._form, end)),
            (
                get_context(self._form, first - 1) == DIGITS,
                get_context(self._form, end) == DIGITS,
            ),
            (get_context(self._form, end), joined_right),
            (get_context(self._word, prev_word),),
            (
                get_context(self._form, prev_word),
                get_context(self._form, first - 1),
                digits > 0,
            ),
            (get_context(self._word, self._word_before[prev_word.clip(min=0)]),),
            (get_context(self._word, end),),
        ]
        hashed = np.array(
            [_combine_hashes(0 * first + i, *parts) for i, parts in enumerate(features)]
        )
        return (
            mix64(hashed.view(np.uint64)) >> np.uint64(64 - FEATURE_HASH_BITS)
        ).astype(np.int32)

    def _is_sign(self, symbols: str) -> np.ndarray:
        return np.isin(self._form, [ord(symbol) + 8 for symbol in symbols])

    def _is_one_of(self, *words: str) -> np.ndarray:
        return np.isin(self._word, Words.of(pa.array(words)).prints().view(np.int64))

    def _cues(self, has_digit: np.ndarray) -> np.ndarray:
        def is_preceded_by(mask: np.ndarray) -> np.ndarray:
            return np.roll(mask, 1) & (self._gap[:-1] != NEW_LINE)

        after_title = is_preceded_by(self._is_one_of(*TITLES, "name"))
        after_title |= is_preceded_by(
            after_title & (self._is_sign(".:") | self._is_one_of("is"))
        )
        is_spelled_out = self._is_one_of("dot") | (
            self._is_one_of("at") & is_preceded_by(self._is_sign("[("))
        )
        return (
            has_digit
            | self._is_sign("@")
            | is_spelled_out
            | (after_title & (self._form == CAPITAL))
        )


def _combine_hashes(state: np.ndarray, *parts: np.ndarray) -> np.ndarray:
    for part in parts:
        state = (state + 1) * GOLDEN_GAMMA.view(np.int64) + part
    return state


def _to_aligned_ascii(text: str) -> bytes:
    """Convert text to ASCII, preserving character offsets.

    Non-ASCII letters become "x" or "X", non-ASCII whitespace a space, and the rest "?".
    """
    if text.isascii():
        return text.encode()
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    non_ascii_idx = np.flatnonzero(code_points > 127)
    distinct, inverse = np.unique(code_points[non_ascii_idx], return_inverse=True)
    replacements = [
        ord(
            " "
            if c.isspace()
            else "?" if not c.isalpha() else "X" if c.isupper() else "x"
        )
        for c in map(chr, distinct)
    ]
    ascii_bytes = code_points.astype(np.uint8)
    ascii_bytes[non_ascii_idx] = np.array(replacements, np.uint8)[inverse]
    return ascii_bytes.tobytes()
