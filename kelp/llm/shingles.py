"""Sets of word shingles as 64-bit hashes, computed over many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_MIX = np.uint64(0xBF58476D1CE4E5B9)
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Bytes of text that are hashed at once; a longer text is hashed alone.
CHUNK = 1_000_000


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(29))


def _chunks(texts: list[str]) -> Iterator[list[bytes]]:
    held, size = [], 0
    for text in texts:
        data = text.encode()
        if held and size + len(data) > CHUNK:
            yield held
            held, size = [], 0
        held.append(data)
        size += len(data) + 1
    if held:
        yield held


def shingle_sets(texts: list[str], words: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its shingles of ``words`` words.

    Words are runs of anything but ASCII white space, with A-Z lowered. A
    text with fewer words has one shingle of all its words, and none without
    words.
    """
    for chunk in _chunks(texts):
        data = np.frombuffer(b"\n".join(chunk) + b"\n", dtype=np.uint8)
        ends_of_texts = np.cumsum([len(c) + 1 for c in chunk])
        space = (data == 32) | ((data >= 9) & (data <= 13))
        edges = np.flatnonzero(np.diff(np.concatenate([[True], space]).astype(np.int8)))
        starts, ends = edges[::2], edges[1::2]
        if not len(starts):
            yield from (np.zeros(0, np.uint64) for _ in chunk)
            continue
        lowered = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint64) + np.uint64(1)
        lengths = ends - starts
        powers = np.cumprod(np.full(int(lengths.max()), _STEP, dtype=np.uint64))
        inside = np.flatnonzero(~space)
        first = np.concatenate([[0], np.cumsum(lengths)[:-1]])
        offset = np.arange(len(inside)) - np.repeat(first, lengths)
        word = _mix(np.add.reduceat(_mix(lowered[inside] * powers[offset]), first))
        owner = np.searchsorted(ends_of_texts, starts, side="right")
        counts = np.bincount(owner, minlength=len(chunk))
        begin = np.concatenate([[0], np.cumsum(counts)])
        total = np.zeros(len(word), dtype=np.uint64)
        for i in range(words):
            after = np.concatenate([word[i:], np.zeros(min(i, len(word)), np.uint64)])
            inside_text = np.arange(len(word)) + i < begin[owner + 1]
            total = np.where(inside_text, _mix(total * _STEP + after), total)
        for at, n in zip(begin.tolist(), counts.tolist()):
            yield np.unique(total[at : at + max(min(n, 1), n - words + 1)])
