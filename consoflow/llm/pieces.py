"""Byte-level vocabularies: splitting texts into pieces and turning pieces into ids.

A byte-level BPE tokenizer splits a text into pieces (words with their leading
space, numbers, runs of signs, white space) and encodes each alone. Texts
repeat most of their pieces, so tasks keep the ids of pieces seen before.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import regex

from consoflow.llm.text import Texts, hashes, ragged

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_SIGN, _LETTER, _NUMBER, _SPACE = range(4)


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """Class of each code point: letter, number, white space or other sign."""
    table = np.full(0x110000, _SIGN, np.uint8)
    everything = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE, r"\s+")):
        for run in regex.findall(pattern, everything):
            table[np.frombuffer(run.encode("utf-32-le"), np.uint32)] = kind
    return table


def split(run: Texts) -> tuple[np.ndarray, np.ndarray]:
    """First bytes of all pieces (with a closing end), and the first piece of each text (likewise).

    The pieces are the matches of ``PATTERN`` in each text.
    """
    points = np.frombuffer(run.data.tobytes().decode("utf-8", "surrogatepass").encode("utf-32-le", "surrogatepass"), np.uint32)
    n = len(points)
    if not n:
        return np.zeros(1, np.int64), np.zeros(len(run) + 1, np.int64)
    at = np.flatnonzero((run.data & 0xC0) != 0x80)  # the first byte of each code point
    kind = _classes()[points]
    fresh = np.zeros(n + 3, bool)
    fresh[np.searchsorted(at, run.offsets)] = True
    fresh[n:] = True
    space = kind == _SPACE
    changed = fresh[:n].copy()
    changed[1:] |= kind[1:] != kind[:-1]
    # A run of signs, letters or numbers takes one space before it along.
    after_blank = np.zeros(n, bool)
    after_blank[1:] = (points[:-1] == 32) & ~fresh[1:n]
    begins = changed & (space | ~after_blank)
    # The last white space before other text stands apart from the rest.
    before_text = np.zeros(n, bool)
    before_text[:-1] = space[:-1] & ~space[1:] & ~fresh[1:n]
    begins |= before_text
    padded = np.concatenate([points, np.zeros(3, np.uint32)])
    mark = np.flatnonzero(begins & (points == ord("'")))
    mark = mark[~fresh[mark + 1]]
    after, second = padded[mark + 1], np.where(fresh[mark + 2], 0, padded[mark + 2])
    one = np.isin(after, np.frombuffer("stmd".encode("utf-32-le"), np.uint32))
    two = np.zeros(len(mark), bool)
    for a, b in ("re", "ve", "ll"):
        two |= (after == ord(a)) & (second == ord(b))
    begins = np.concatenate([begins, np.ones(4, bool)])
    begins[mark[one | two] + 1] = False
    begins[mark[one] + 2] |= ~space_at(space, mark[one] + 2)
    begins[mark[two] + 3] |= ~space_at(space, mark[two] + 3)
    first = np.flatnonzero(begins[:n])
    starts = np.append(at[first], len(run.data))
    return starts, np.searchsorted(starts, run.offsets)


def space_at(space: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Whether white space stands at each position; white space has found its own borders already."""
    return space[np.minimum(positions, len(space) - 1)] & (positions < len(space))


class PieceIds:
    """Ids of pieces, kept between batches up to ``most`` pieces; beyond, it starts anew.

    ``encode`` gives the ids of some pieces, one piece after the other, and how many each has.
    """

    def __init__(self, encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]], most: int = 1_000_000):
        self._encode, self._most = encode, most
        self._clear()

    def _clear(self) -> None:
        self._known = np.zeros(0, np.uint64)
        self._start, self._length = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.int32)

    def encode(self, run: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a run of texts, and the end of each text's ids."""
        starts, text_first = split(run)
        found, which = np.unique(hashes(run.data, starts[:-1], starts[1:]), return_inverse=True)
        if len(self._known) > self._most:
            self._clear()
        at = np.searchsorted(self._known, found)
        new = at == len(self._known)
        new[~new] = self._known[at[~new]] != found[~new]
        if new.any():
            some = np.zeros(len(found), np.int64)
            some[which] = np.arange(len(which))  # one place where each piece stands
            data = run.data.tobytes()
            unknown = some[new]
            flat, length = self._encode([data[a:b] for a, b in zip(starts[unknown].tolist(), starts[unknown + 1].tolist(), strict=True)])
            start = len(self._ids) + np.cumsum(length) - length
            self._ids = np.concatenate([self._ids, flat])
            self._known, self._start, self._length = (
                np.insert(old, at[new], add)
                for old, add in ((self._known, found[new]), (self._start, start), (self._length, length))
            )
            at = np.searchsorted(self._known, found)
        length = self._length[at][which]
        ends = np.concatenate([[0], np.cumsum(length)])[text_first[1:]]
        return self._ids[ragged(self._start[at][which], length)], ends
