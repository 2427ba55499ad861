"""Plain counts of a text's words, characters, lines and repetitions.

Words are runs of anything but space and the control characters tab to
carriage return. A null text has no words and counts like an empty one.
"""

from __future__ import annotations

from collections import Counter

import numpy as np

WINDOW = 8
_SPACE = b" \t\n\x0b\x0c\r"
_SYMBOLS = b"#*$%&|<>"
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def repeated_words(words: list[bytes], width: int = WINDOW) -> int:
    """How many words lie in a window of ``width`` words found twice or more."""
    n = len(words) - width + 1
    if n < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(n, np.uint64)
    for i in range(width):
        windows = windows * _MULTIPLIER + codes[i:i + n]
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    found = np.zeros(n, bool)
    found[order[1:][same]] = True
    found[order[:-1][same]] = True
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(found)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + width, -1)
    return int((np.cumsum(edges)[:-1] > 0).sum())


def base_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """``(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)``."""
    text = text or ""
    data = text.encode()
    words = data.split()
    spaces = len(data) - len(data.translate(None, _SPACE))
    symbols = len(data) - len(data.translate(None, _SYMBOLS))
    lines = [x for x in data.split(b"\n") if x.strip()]
    return len(words), len(text) - spaces, symbols, len(lines) - len(set(lines)), repeated_words(words)


SHAPE_FEATURES = [
    "log_words", "word_length", "distinct_share", "top_word_share", "symbol_share", "digit_share", "upper_share",
    "stop_share", "comma_share", "bang_share", "bar_share", "other_punctuation_share", "non_ascii_share",
    "lines_per_word", "repeated_line_share", "repeated_word_share",
]


def shape_features(text: str | None) -> list[float]:
    """The statistics of ``SHAPE_FEATURES``; shares are per byte, line or word."""
    text = text or ""
    data = text.encode()
    words = data.split()
    n_bytes, n_words = max(1, len(data)), max(1, len(words))
    seen = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    lines = [x for x in data.split(b"\n") if x.strip()]
    counts = Counter(words)

    def share(chars: bytes) -> float:
        return float(seen[list(chars)].sum()) / n_bytes

    return [
        float(np.log1p(len(words))), n_bytes / n_words, len(counts) / n_words,
        max(counts.values(), default=0) / n_words, share(b"#*$%&<>"), share(b"0123456789"),
        float(seen[65:91].sum()) / n_bytes, share(b"."), share(b","), share(b"!"), share(b"|"),
        share(b"\"'()-/:;=?@[]_{}~+"), float(seen[128:].sum()) / n_bytes, len(lines) / n_words,
        1 - len(set(lines)) / max(1, len(lines)), repeated_words(words) / n_words,
    ]
