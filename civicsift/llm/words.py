"""Words of texts as hashes.

In scripts that put no spaces between words, such as Chinese, Japanese and Thai, each
character counts as a word."""

from __future__ import annotations

import re

import numpy as np

# Characters beyond ASCII that separate words: spaces, punctuation, arrows and symbols.
_APART = "\u0080-\u00a9\u00ab-\u00b4\u00b6-\u00b9\u00bb-\u00bf\u00d7\u00f7\u2000-\u206f\u2190-\u2bff\u3000-\u3004\u3008-\u3020\u30a0\u30fb\uff01-\uff0f"
# Thai to Lao, Burmese, Khmer, Japanese syllables, Chinese characters.
_UNSPACED = ("\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u309f\u30a1-\u30fa\u30fc-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff"
             "\uff66-\uff9f\U00020000-\U0003ffff")
WORD = re.compile(rf"[{_UNSPACED}]|[^\x00-/:-@\[-\^`{{-\x7f{_APART}{_UNSPACED}]+")


_ASCII_WORD = np.array([b >= 128 or chr(b).isalnum() or b == 95 for b in range(256)])
_SEPARATORS = re.compile(f"[{_APART}]+")
_ALONE = re.compile(f"[{_UNSPACED}]")
_BASE = 0x9E3779B97F4A7C15
_PIECE = 1 << 18


def _spaced(text: str) -> str:
    """The text with white space wherever a word ends."""
    return text if text.isascii() else _ALONE.sub(r" \g<0> ", _SEPARATORS.sub(" ", text))


def _powers(base: int) -> np.ndarray:
    factors = np.full(2 * _PIECE, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


class WordHasher:
    """Hashes all words of a text at once: the words that ``WORD`` finds, lower-cased.

    A word's hash is a polynomial of its bytes, taken from running sums over the text."""

    def __init__(self):
        self.up, self.down = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))

    def _long(self, word: np.ndarray) -> int:
        """The polynomial of one word of any length."""
        parts = (int((word[at:at + _PIECE] * self.up[:len(word[at:at + _PIECE])]).sum()) * pow(_BASE, at, 1 << 64)
                 for at in range(0, len(word), _PIECE))
        return sum(parts) % (1 << 64)

    def _piece(self, data: bytes) -> np.ndarray:
        """Hashes of the words of a byte string with white space at both ends."""
        values = np.frombuffer(data, np.uint8)
        inside = _ASCII_WORD[values]
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        starts, ends = edges[::2], edges[1::2]
        if len(data) > len(self.up):  # one word longer than a piece
            hashes = np.array([self._long(values[a:b]) for a, b in zip(starts, ends)], np.uint64)
        else:
            sums = np.cumsum(values * self.up[:len(values)])
            hashes = (sums[ends - 1] - sums[starts - 1]) * self.down[starts]
        hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return hashes ^ (hashes >> np.uint64(29))

    def texts(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Word hashes of all texts in one array, and the bounds of each text in it."""
        found, sizes = [np.zeros(0, np.uint64)], [0]
        for text in texts:
            text = text or ""
            data = _spaced(text).lower().encode("utf-8", "surrogatepass")
            start = total = 0
            while start < len(data):
                end = start + _PIECE
                while end < len(data) and _ASCII_WORD[data[end]]:
                    end += 1
                found.append(self._piece(b" " + data[start:end] + b" "))
                total += len(found[-1])
                start = end
            sizes.append(total)
        return np.concatenate(found), np.cumsum(sizes)
