"""Token ids of whole text blocks, encoding each distinct chunk of text only once.

A tokenizer that splits at white space gives a word the same ids wherever it
stands.  Blocks are therefore cut into chunks with array operations, chunks are
told apart by hash, and only those not seen before reach the encoder.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

from storepulse.llm.spans import hash_spans, spans_of

# Chunks remembered by one task before it starts anew.
REMEMBERED = 800_000
_SPACE = np.array([9 <= b <= 13 or b == 32 for b in range(256)])
# White space beyond ASCII, in UTF-8: by first byte, the second byte and the third bytes.
_RARE_SPACES = {0xC2: [(0x85, None), (0xA0, None)], 0xE1: [(0x9A, {0x80})],
                0xE2: [(0x80, {*range(0x80, 0x8B), 0xA8, 0xA9, 0xAF}), (0x81, {0x9F})], 0xE3: [(0x80, {0x80})]}


def _odd_texts(buf: np.ndarray, offsets: np.ndarray, specials: Sequence[bytes]) -> np.ndarray:
    """Texts to encode whole: with white space beyond ASCII, or a special token's own text."""
    found = []
    ahead = np.concatenate([buf, np.zeros(2, np.uint8)])
    for first, rest in _RARE_SPACES.items():
        at = np.flatnonzero(buf == first)
        for second, thirds in rest:
            hit = at[ahead[at + 1] == second]
            found.append(hit if thirds is None else hit[np.isin(ahead[hit + 2], list(thirds))])
    if specials:
        raw = buf.tobytes()
        for special in specials:
            at = raw.find(special)
            while at >= 0:
                found.append(np.array([at]))
                at = raw.find(special, at + 1)
    return np.unique(np.searchsorted(offsets, np.concatenate(found), side="right") - 1)


def cut(buf: np.ndarray, offsets: np.ndarray, specials: Sequence[bytes],
        keep_spaces: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and text numbers of the chunks, in order.

    A chunk is a run without white space.  With ``keep_spaces`` it takes one
    space before it, and what is left of the white space are chunks too: all
    but its last character, then that character, or all of it at a text's end.
    """
    start, end, doc = spans_of(~_SPACE[buf], offsets)
    if keep_spaces:
        gap_start, gap_end, gap_doc = spans_of(_SPACE[buf], offsets)
        inner = gap_end < offsets[gap_doc + 1]
        last = gap_end - 1
        joins = inner & (buf[last] == 32)
        begin = start.copy()
        has = (start > offsets[doc]) & (buf[np.maximum(start - 1, 0)] == 32)
        begin[has] -= 1
        body_end = np.where(inner, last, gap_end)
        body, alone = body_end > gap_start, inner & ~joins
        start = np.concatenate([begin, gap_start[body], last[alone]])
        end = np.concatenate([end, body_end[body], gap_end[alone]])
        doc = np.concatenate([doc, gap_doc[body], gap_doc[alone]])
        order = np.argsort(start, kind="stable")
        start, end, doc = start[order], end[order], doc[order]
    odd = _odd_texts(buf, offsets, specials)
    if len(odd):
        plain = ~np.isin(doc, odd)
        start, end = np.concatenate([start[plain], offsets[odd]]), np.concatenate([end[plain], offsets[odd + 1]])
        doc = np.concatenate([doc[plain], odd])
        order = np.argsort(start, kind="stable")
        start, end, doc = start[order], end[order], doc[order]
    return start, end, doc


class ChunkEncoder:
    """Encodes text blocks through ``encode_texts``, which maps distinct texts to id lists."""

    def __init__(self, encode_texts: Callable[[list[str]], list[list[int]]], specials: Sequence[str] = (),
                 keep_spaces: bool = True):
        self.encode_texts, self.keep_spaces = encode_texts, keep_spaces
        self.specials = [s.encode() for s in specials]
        self.forget()

    def forget(self) -> None:
        # Sorted hashes of the chunks seen, and where in ``bounds`` each has its ids: 16 bytes a chunk.
        self.known, self.places = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.bounds = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def encode_block(self, buf: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All token ids of the block's texts, and n + 1 offsets by text."""
        start, end, doc = cut(buf, offsets, self.specials, self.keep_spaces)
        if not len(start):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        if len(self.known) > REMEMBERED:
            self.forget()
        hashes, first, which = np.unique(hash_spans(buf, start, end), return_index=True, return_inverse=True)
        at = np.searchsorted(self.known, hashes)
        new = np.flatnonzero(np.searchsorted(self.known, hashes, side="right") == at)
        if len(new):
            raw = buf.tobytes()
            lists = self.encode_texts([raw[start[first[i]]:end[first[i]]].decode("utf-8", "replace") for i in new])
            self.known, self.places = (np.insert(self.known, at[new], hashes[new]),
                                       np.insert(self.places, at[new], len(self.known) + np.arange(len(new))))
            self.ids = np.concatenate([self.ids, np.fromiter((t for ids in lists for t in ids), np.int32)])
            self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum([len(ids) for ids in lists])])
        row = self.places[np.searchsorted(self.known, hashes)][which]
        size = self.bounds[row + 1] - self.bounds[row]
        total = np.concatenate([[0], np.cumsum(size)])
        at = np.arange(total[-1]) + np.repeat(self.bounds[row] - total[:-1], size)
        return self.ids[at], total[np.searchsorted(doc, np.arange(len(offsets)))]
