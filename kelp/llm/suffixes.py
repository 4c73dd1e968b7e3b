"""Repeated strings among pieces of text, by a suffix array made in two stages."""

from __future__ import annotations

import numpy as np


def suffix_order(text: np.ndarray, places: np.ndarray, depth: int) -> np.ndarray:
    """``places`` in the order of the suffixes that start there, by their first ``depth`` bytes.

    ``text`` ends with at least ``depth`` zeros. A suffix that is smaller
    than its successor is sorted directly. Every other one follows from its
    successor, which comes before it: a scan over the buckets of first bytes,
    from the lowest up, meets the successors in order and puts each
    predecessor at the next free place of its own bucket. ``places`` must
    hold the successor of each suffix that is not smaller than it.
    """
    wanted = np.zeros(len(text) + 1, dtype=bool)
    wanted[places] = True
    smaller = smaller_than_next(text)
    direct = places[smaller[places]]
    windows = np.lib.stride_tricks.sliding_window_view(text, depth)
    direct = direct[np.argsort(windows[direct].view(f"S{depth}").ravel())] if len(direct) else direct
    bounds = np.searchsorted(text[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    order = []

    def predecessors(of: np.ndarray) -> np.ndarray:
        before = of[of > 0] - 1
        return before[wanted[before] & ~smaller[before]]

    for byte in np.unique(text[places]).tolist():
        # The larger suffixes of a bucket come first. Runs of its byte are led on from within the bucket.
        front = induced[byte]
        at = 0
        while at < len(front):
            before = predecessors(front[at])
            same = before[text[before] == byte]
            if len(same):
                front.append(same)
            at += 1
        bucket = np.concatenate([*front, direct[bounds[byte] : bounds[byte + 1]]]).astype(np.int64)
        order.append(bucket)
        before = predecessors(bucket)
        before = before[text[before] > byte]
        before = before[np.argsort(text[before], kind="stable")]
        cuts = np.flatnonzero(np.diff(text[before])) + 1
        for part in np.split(before, cuts):
            if len(part):
                induced[text[part[0]]].append(part)
    return np.concatenate([np.zeros(0, np.int64), *order])


def smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one after it; the last one is."""
    change = np.flatnonzero(text[1:] != text[:-1])
    rises = np.append(text[change] < text[change + 1], True)
    return rises[np.searchsorted(change, np.arange(len(text)))]


def common_prefixes(text: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Length of the common prefix of each suffix and the one before it in ``order``, at most ``depth``."""
    windows = np.lib.stride_tricks.sliding_window_view(text, depth)
    lengths = np.zeros(len(order), dtype=np.int64)
    for at in range(1, len(order), 50_000):
        now = order[at : at + 50_000]
        differ = windows[now] != windows[order[at - 1 : at - 1 + len(now)]]
        lengths[at : at + len(now)] = np.where(differ.any(axis=1), differ.argmax(axis=1), depth)
    return lengths


def repeated_places(pieces: list[bytes], length: int) -> list[np.ndarray]:
    """For each piece, where strings of ``length`` bytes start that also start elsewhere in the pieces."""
    # A zero after each piece, and bytes raised by one where they allow it, keep strings within their piece.
    data = [np.frombuffer(p, dtype=np.uint8) for p in pieces]
    gap = np.zeros(1, np.uint8)
    text = np.concatenate([x for p in data for x in (p, gap)] + [np.zeros(length, np.uint8)])
    # UTF-8 never uses 255, so that byte is free to stand for zero.
    inside = np.ones(len(text), dtype=bool)
    ends = np.cumsum([len(p) + 1 for p in data]) - 1
    inside[ends] = False
    inside[ends[-1] :] = False
    text = np.where(inside & (text == 0), 255, text).astype(np.uint8)
    starts = ends - [len(p) for p in data]
    counts = np.maximum([len(p) - length + 1 for p in data], 0)
    valid = np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    # Successors of larger suffixes are needed up to the first that is smaller than its own.
    wanted = np.zeros(len(text) + 1, dtype=bool)
    wanted[valid] = True
    smaller, new = smaller_than_next(text), valid
    while len(new := new[~smaller[new]] + 1):
        new = new[~wanted[new]]
        wanted[new] = True
    places = np.flatnonzero(wanted[: len(text) - length + 1])
    order = suffix_order(text, places, length)
    same = common_prefixes(text, order, length) == length
    repeated = np.zeros(len(text) + 1, dtype=bool)
    repeated[order[same]] = True
    repeated[order[np.flatnonzero(same) - 1]] = True
    return [np.flatnonzero(repeated[a : a + n]) for a, n in zip(starts.tolist(), counts.tolist())]
