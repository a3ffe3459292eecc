"""Words of a UTF-8 text buffer found and hashed with whole-array operations."""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)


_held_powers: list[np.ndarray] = []


def _powers(size: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse, at least ``size`` of each; the longest made so far are kept."""
    if not _held_powers or len(_held_powers[0]) < size:
        _held_powers.clear()
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            powers = np.full(size, base, np.uint64)
            powers[0] = 1
            _held_powers.append(np.cumprod(powers, out=powers))
    return _held_powers


def spans_of(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and text numbers of the maximal runs of true in ``inside``; no run crosses two texts."""
    n = len(inside)
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:n]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | edge[1:n]
    start = np.flatnonzero(starts)
    return start, np.flatnonzero(ends) + 1, np.searchsorted(offsets, start, side="right") - 1


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * _MIX
    return h ^ (h >> np.uint64(29))


def prefix_hashes(buf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Prefix sums s of a polynomial, and factors d: (s[b] - s[a]) * d[a] depends on the bytes a to b alone."""
    up, down = _powers(1 << max(20, int(len(buf)).bit_length()))
    sums = np.zeros(len(buf) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[buf] * up[:len(buf)], out=sums[1:])
    return sums, down


def hash_spans(buf: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes."""
    sums, down = prefix_hashes(buf)
    return mixed((sums[end] - sums[start]) * down[start])


# Kinds of characters: between words, within a word, a word by itself, and marks that belong to what stands before.
GAP, LETTER, SINGLE, MARK = range(4)
# Scripts written without spaces between words: Thai and Lao, Myanmar, Khmer, Tai scripts, Balinese, kana and Bopomofo,
# Han, Yi, Javanese, Tangut, Khitan and Nushu.
UNSPACED = [
    (0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x1950, 0x19DF), (0x1A20, 0x1AAF), (0x1B00, 0x1B7F),
    (0x3005, 0x3007), (0x3021, 0x312F), (0x31A0, 0x31BF), (0x31F0, 0x31FF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF),
    (0xA000, 0xA4CF), (0xA980, 0xA9FF), (0xAA60, 0xAADF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x16FE0, 0x18DFF),
    (0x1AFF0, 0x1B2FF), (0x20000, 0x3FFFF)]


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """The kind of every code point.  Symbols such as emoji are words, so that texts of them alone differ."""
    kinds = np.full(0x110000, LETTER, np.uint8)
    for low, high in UNSPACED:
        kinds[low:high + 1] = SINGLE
    for point in range(0x20000):  # all assigned marks, symbols, punctuation and spaces but a few marks
        category = unicodedata.category(chr(point))
        if category[0] in "PZ" or category == "Cc" or point == 0x200B:
            kinds[point] = GAP
        elif category[0] == "M" or category == "Cf":
            kinds[point] = MARK
        elif category[0] == "S":
            kinds[point] = SINGLE
    kinds[0xE0000:0xE01F0] = MARK
    kinds[:128] = [LETTER if chr(b).isalnum() else GAP for b in range(128)]
    return kinds


def word_spans(buf: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and text numbers of all words.

    A word is a run of letters, digits and their marks, or one character of a
    script without spaces, or one symbol beyond ASCII.
    """
    kinds = character_kinds()
    kind = kinds[buf]  # right for ASCII
    wide = np.flatnonzero(buf >= 0xC0)
    if not len(wide):
        return spans_of(kind == LETTER, offsets)
    lead = buf[wide].astype(np.int64)
    size = 2 + (lead >= 0xE0) + (lead >= 0xF0)
    point = lead & (0x7F >> size)
    for j in range(1, 4):
        more = size > j
        point[more] = point[more] << 6 | buf[wide[more] + j] & 0x3F
    found = kinds[point]
    kind[wide] = found
    for j in range(1, 4):
        kind[wide[size > j] + j] = found[size > j]
    start, end, doc = spans_of(kind != GAP, offsets)
    # Runs are cut before each single character, and before letters that follow one and its marks.
    first = np.flatnonzero((buf & 0xC0) != 0x80)
    base = first[kind[first] != MARK]
    after = np.concatenate([[False], kind[base[:-1]] == SINGLE])
    cuts = base[(kind[base] == SINGLE) | (after & (kind[base] == LETTER))]
    if not len(cuts):
        return start, end, doc
    starts = np.union1d(start, cuts)
    run = np.searchsorted(start, starts, side="right") - 1
    return starts, np.minimum(np.append(starts[1:], len(buf)), end[run]), doc[run]


def word_ngrams(buf: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``words`` consecutive words, and offsets by text.

    A text of fewer words has one n-gram of all its words; one without words has none.
    """
    start, end, doc = word_spans(buf, offsets)
    h = hash_spans(buf, start, end)
    count = np.bincount(doc, minlength=len(offsets) - 1)
    grams = np.where(count > 0, np.maximum(count - words + 1, 1), 0)
    first = np.cumsum(count) - count
    bounds = np.concatenate([[0], np.cumsum(grams)])
    at = np.arange(bounds[-1]) - np.repeat(bounds[:-1] - first, grams)
    stop = np.repeat(first + count, grams)
    out = np.zeros(len(at), np.uint64)
    for j in range(words):
        inside = at + j < stop
        out = mixed(out + np.uint64(j + 1)) + np.where(inside, h[np.minimum(at + j, max(len(h) - 1, 0))], np.uint64(0)) if len(h) else out
    return mixed(out), bounds
