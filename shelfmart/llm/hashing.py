"""64-bit codes of words and their mixing, the same in every process."""

from __future__ import annotations

import numpy as np
import xxhash

_KNOWN_WORDS, _LONGEST = 100_000, 64  # some 15 MB in every Python worker
_B, _C = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class WordCodes(dict):
    """Codes of words; those of short ones are remembered up to a bound."""

    def __missing__(self, word: str | bytes) -> int:
        code = xxhash.xxh3_64_intdigest(word)
        if len(word) <= _LONGEST:
            if len(self) >= _KNOWN_WORDS:
                self.clear()
            self[word] = code
        return code


WORD_CODES = WordCodes()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each number over all 64."""
    x = (x ^ (x >> np.uint64(30))) * _B
    x = (x ^ (x >> np.uint64(27))) * _C
    return x ^ (x >> np.uint64(31))
