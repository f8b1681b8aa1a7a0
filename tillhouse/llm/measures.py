"""Per-document text metrics used by the quality rules and the quality classifier."""

from collections import Counter
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import zstandard

# Word delimiters, matching those used by `bytes.split`.
WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8


class TextMetrics:
    """Lazily computed metrics for a single text. Fractions are 0 when the denominator is 0."""

    def __init__(self, text: str):
        self.text = text

    @cached_property
    def words(self) -> list[bytes]:
        """The UTF-8 encoded words, in order."""
        return self.text.encode().split()

    @cached_property
    def word_counts(self) -> Counter[bytes]:
        """The number of occurrences of each word."""
        return Counter(self.words)

    @cached_property
    def lines(self) -> list[str]:
        """The non-blank lines."""
        return [line for line in self.text.split("\n") if line.strip(WHITE_SPACE)]

    @cached_property
    def char_counts(self) -> dict[str, int]:
        """The number of occurrences of each non-whitespace character."""
        code_points = np.frombuffer(self.text.encode("utf-32-le"), np.uint32)
        code_points, counts = np.unique(code_points, return_counts=True)
        frequencies = zip(map(chr, code_points.tolist()), counts.tolist(), strict=True)
        return {char: count for char, count in frequencies if char not in WHITE_SPACE}

    @property
    def n_words(self) -> int:
        """The number of words."""
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """The number of non-whitespace code points."""
        return sum(self.char_counts.values())

    @property
    def n_symbols(self) -> int:
        """The number of symbol characters typical of markup and tables."""
        return sum(self.char_counts.get(symbol, 0) for symbol in SYMBOLS)

    @cached_property
    def n_dup_lines(self) -> int:
        """The number of lines that duplicate an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """The number of words covered by repeated n-grams of length `REPEAT_WINDOW`."""
        ngram_counts = Counter(self._windows(REPEAT_WINDOW))
        if len(ngram_counts) > self.n_words - REPEAT_WINDOW:
            return 0
        starts = np.flatnonzero(
            [ngram_counts[ngram] > 1 for ngram in self._windows(REPEAT_WINDOW)]
        )
        return REPEAT_WINDOW + int(np.minimum(np.diff(starts), REPEAT_WINDOW).sum())

    @property
    def dup_line_char_share(self) -> float:
        """The fraction of line characters that belong to duplicates of an earlier line."""
        total = sum(map(len, self.lines))
        return (total - sum(map(len, set(self.lines)))) / max(total, 1)

    @property
    def top_word_share(self) -> float:
        """The relative frequency of the most common word."""
        return self.per_word(max(self.word_counts.values(), default=0))

    @property
    def stutter_share(self) -> float:
        """The fraction of words that repeat the preceding word."""
        return self.per_word(sum(map(bytes.__eq__, self.words, self.words[1:])))

    @property
    def compression(self) -> float:
        """The compression ratio (original size / compressed size) at zstandard level 1."""
        raw = self.text.encode()
        return len(raw) / len(zstandard.compress(raw, 1))

    def per_word(self, count: float) -> float:
        """Normalize `count` by the number of words."""
        return count / max(self.n_words, 1)

    def char_share(self, predicate: Callable[[str], bool]) -> float:
        """Return the fraction of non-whitespace characters that satisfy `predicate`."""
        n_matching = sum(
            count for char, count in self.char_counts.items() if predicate(char)
        )
        return n_matching / max(self.word_chars, 1)

    def line_share(self, predicate: Callable[[str], bool]) -> float:
        """Return the fraction of non-blank lines that satisfy `predicate` after stripping."""
        return sum(predicate(line.strip()) for line in self.lines) / max(
            len(self.lines), 1
        )

    def _windows(self, size: int) -> Iterator[tuple[bytes, ...]]:
        return zip(*(self.words[offset:] for offset in range(size)), strict=False)
