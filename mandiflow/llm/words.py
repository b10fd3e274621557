"""Word and shingle hashes of many texts at once.

A word is a run of bytes other than space and the controls 9 to 13. Hashes
are 64-bit polynomials over the word's bytes, computed with numpy over slices
of a batch, so the cost per word is a few nanoseconds and memory stays
bounded by the slice, however long a text is.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

SLICE = 1 << 20

SPACE = np.zeros(256, dtype=bool)
SPACE[[32, *range(9, 14)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers, so that every input bit affects every output bit."""
    x = np.asarray(x, dtype=np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[65:91] = _BYTE[97:123]
_LETTERS = np.array([not (chr(b).isalnum() or b > 127) for b in range(256)])
_BASE = 0x5851F42D4C957F2D


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, SLICE), _powers(pow(_BASE, -1, 1 << 64), SLICE)


class Words:
    """The words of a batch of texts: ``hash`` and text number ``doc`` of each, in order; ``first`` word of each text.

    ``lower`` takes A-Z as a-z; ``letters`` also ends words at ASCII signs.
    """

    def __init__(self, texts: Sequence[str | None], lower: bool = False, letters: bool = False):
        raw = [(t or "").encode() for t in texts]
        self.bytes = np.frombuffer(b"\n".join(raw) + b"\n", dtype=np.uint8)
        self.text_start = np.zeros(len(raw) + 1, dtype=np.int64)
        np.cumsum([len(r) + 1 for r in raw], out=self.text_start[1:])
        space = (_LETTERS if letters else SPACE)[self.bytes]
        edge = np.flatnonzero(np.diff(space, prepend=True))
        self.start, self.end = edge[0::2], edge[1::2]
        self.doc = np.searchsorted(self.text_start, self.start, side="right") - 1
        self.first = np.searchsorted(self.doc, np.arange(len(raw) + 1))
        table = (_BYTE_LOWER if lower else _BYTE).copy()
        table[_LETTERS if letters else SPACE] = 0
        self.hash = self._hashes(table)

    def _hashes(self, table: np.ndarray) -> np.ndarray:
        out = np.empty(len(self.start), dtype=np.uint64)
        at = 0
        while at < len(out):
            begin = self.start[at]
            to = max(at + 1, int(np.searchsorted(self.end, begin + SLICE, side="right")))
            size = int(self.end[to - 1] - begin)
            up, down = (_UP, _DOWN) if size <= SLICE else (_powers(_BASE, size), _DOWN)  # a word longer than a slice
            terms = table[self.bytes[begin : begin + size]] * up[:size]
            rel = self.start[at:to] - begin
            out[at:to] = np.add.reduceat(terms, rel) * down[rel]
            at = to
        return mix(out)

    def windows(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of each run of ``k`` words inside one text, and the number of its first word."""
        n = len(self.hash) - k + 1
        if n <= 0:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        at = np.flatnonzero(self.doc[:n] == self.doc[k - 1 :])
        total = np.zeros(len(at), dtype=np.uint64)
        for j in range(k):
            total = total * np.uint64(_BASE) + self.hash[at + j]
        return mix(total + np.uint64(k)), at

    def shingle_sets(self, k: int) -> list[np.ndarray]:
        """Each text's distinct ``k``-word shingles, sorted; shorter texts have their whole sequence as one."""
        hashes, at = self.windows(k)
        cut = np.searchsorted(at, self.first)
        out = []
        for i in range(len(self.first) - 1):
            words = self.hash[self.first[i] : self.first[i + 1]]
            if 0 < len(words) < k:
                total = np.zeros(1, dtype=np.uint64)
                for h in words:
                    total = total * np.uint64(_BASE) + h
                out.append(mix(total + np.uint64(len(words))))
            else:
                out.append(np.unique(hashes[cut[i] : cut[i + 1]]))
        return out
