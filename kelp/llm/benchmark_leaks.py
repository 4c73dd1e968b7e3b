"""Benchmark passages that leaked into documents, up to a few edits.

Benchmark items are cut into overlapping parts, long ones and, for passages
copied without their surroundings, short ones. A part with at most k edits
keeps all but k * q of its runs of q characters (q-grams), at nearly the same
distance from its start. So the q-grams that a document shares with an item are
gathered per band of such distances, in bands that overlap by half, and counted
for each part. Only parts with enough of them are compared with the text there,
all those with the same place in the text at once: items often begin alike.
"""

from __future__ import annotations

import re

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelp.llm.texts import map_texts, read_table, whole_text

GRAM = 10
#: Characters of a part, and from one part's start to the next.
PARTS = ((160, 80), (80, 20))
#: Edits allowed per character of a part.
EDITS = 0.08
#: Parts whose regions begin within so many characters are compared together, this many at once.
REGION = 64
PARTS_AT_ONCE = 4096
#: Benchmark characters searched for at once; a larger benchmark takes several passes over the documents.
CHARACTERS_PER_PASS = 20_000_000

_GAP = np.zeros(1, dtype=np.uint16)
_WORDS = re.compile(r"[^\W_]+")
#: Two characters of one word or number; scripts without spaces have no such bounds.
_INSIDE = re.compile(r"[a-z0-9\u00c0-\u052f]{2}")
_FACTOR = 0x9E3779B97F4A7C15


def plain(text: str) -> np.ndarray:
    """The text in lower case with single spaces for everything but letters and digits, as UTF-16 units."""
    return np.frombuffer(" ".join(_WORDS.findall(text.lower())).encode("utf-16-le"), dtype=np.uint16)


def grams(units: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``GRAM`` characters from each place on."""
    total, length, power = units.astype(np.uint64), 1, _FACTOR
    done, done_length = np.zeros(len(units) + 1, dtype=np.uint64), 0
    # Hashes of 1, 2, 4 ... characters are joined as the binary digits of GRAM say.
    while True:
        if GRAM & length:
            n = max(0, len(units) - done_length - length + 1)
            done = done[:n] * np.uint64(power) + total[done_length : done_length + n]
            done_length += length
        if length * 2 > GRAM:
            return done
        total = total[: max(0, len(total) - length)] * np.uint64(power) + total[length:]
        length, power = 2 * length, power * power % 2**64


def budget(length: int) -> int:
    """Edits allowed in a part; few enough that at least one of its q-grams is kept."""
    return min(int(EDITS * length), (length - GRAM) // GRAM)


def part_starts(length: int, size: int, stride: int) -> list[int]:
    """Where the parts of an item start; the last two end with it, so no tail is left out."""
    last = max(0, length - size)
    return sorted({*range(0, last, stride), max(0, last - size), last})


def fewest_edits(parts: list[np.ndarray], region: np.ndarray) -> np.ndarray:
    """Fewest edits between each of the parts and any stretch of the region.

    A column of the table of distances is kept as the bits of two numbers,
    where it rises and where it falls (Myers, Hyyrö). The columns of all parts
    stand side by side in these numbers, with an empty bit after each.
    """
    lengths = np.array([len(p) for p in parts])
    tops = np.cumsum(lengths + 1) - 2
    units = np.concatenate([x for part in parts for x in (part, _GAP)])

    def number(bits: np.ndarray) -> int:
        return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")

    def at_tops(value: int) -> np.ndarray:
        data = np.frombuffer(value.to_bytes(len(units) // 8 + 1, "little"), dtype=np.uint8)
        return data[tops >> 3] >> (tops & 7) & 1

    inside = np.ones(len(units), dtype=bool)
    inside[tops + 1] = False
    places: dict[int, int] = {}
    every = number(inside)
    rises, falls, edits = every, 0, lengths.copy()
    best = edits.copy()
    for unit in region.tolist():
        if unit not in places:
            places[unit] = number((units == unit) & inside)
        equal = places[unit]
        diagonal = ((((equal & rises) + rises) ^ rises) | equal | falls) & every
        up, down = falls | (every & ~(diagonal | rises)), rises & diagonal
        edits += at_tops(up)
        edits -= at_tops(down)
        np.minimum(best, edits, out=best)
        up, down = up << 1 & every, down << 1 & every
        rises, falls = down | (every & ~(diagonal | up)), up & diagonal
    return best


class Items:
    """Benchmark items and where each of their q-grams stands."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = [(item, units) for item, text in items if len(units := plain(text)) >= GRAM]
        own = [grams(units) for _, units in self.items]
        hashes = np.concatenate([np.zeros(0, np.uint64), *own])
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.owners = np.repeat(np.arange(len(own)), [len(x) for x in own])[order]
        self.places = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(x)) for x in own)])[order]
        self.lengths = np.array([len(units) for _, units in self.items], dtype=np.int64)
        self.seen = np.zeros(1 << 22, dtype=bool)
        self.seen[self._slot(self.hashes)] = True
        # The parts of all items in one list: item, start and length; and for each size how many an item has and where they begin.
        self.parts, self.firsts, at = np.zeros((0, 3), dtype=np.int64), {}, 0
        for size, stride in PARTS:
            lengths = np.minimum(self.lengths, size)
            starts = [part_starts(int(n), int(length), stride) for n, length in zip(self.lengths, lengths)]
            counts = np.array([len(x) for x in starts], dtype=np.int64)
            flat = np.array([x for y in starts for x in y], dtype=np.int64)
            self.firsts[size] = counts, at + np.cumsum(counts) - counts
            self.parts = np.concatenate([self.parts, np.stack([np.repeat(np.arange(len(counts)), counts), flat, np.repeat(lengths, counts)], axis=1)])
            at += len(flat)
        self.short = ahocorasick.Automaton()
        for item, text in items:
            if 0 < len(plain(text)) < GRAM:
                wanted = text.strip().lower()
                self.short.add_word(wanted, (len(wanted), self.short.get(wanted, (0, []))[1] + [item]))
        self.short.make_automaton()

    @staticmethod
    def _slot(hashes: np.ndarray) -> np.ndarray:
        return (hashes * np.uint64(_FACTOR)) >> np.uint64(42)

    def _verbatim(self, text: str) -> dict[int, int]:
        """Items too short for q-grams that stand in the text as they are, not within a longer word or number."""
        found: dict[int, int] = {}
        lowered = text.lower() if len(self.short) else ""
        for end, (length, items) in self.short.iter(lowered) if lowered else ():
            before, after = lowered[max(0, end - length) : end - length + 2], lowered[end : end + 2]
            if not (len(before) == 2 and _INSIDE.match(before) and end >= length) and not _INSIDE.match(after):
                found |= dict.fromkeys(items, 0)
        return found

    def leaks(self, text: str) -> dict[int, int]:
        """Items with a part in the text, each with the fewest edits of its parts."""
        found = self._verbatim(text)
        units = plain(text)
        if not self.items or len(units) < GRAM:
            return found
        own = grams(units)
        at = np.flatnonzero(self.seen[self._slot(own)])
        low, high = (np.searchsorted(self.hashes, own[at], side) for side in ("left", "right"))
        counts = high - low
        total = int(counts.sum())
        if not total:
            return found
        entries = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(total)
        owners, places = self.owners[entries], self.places[entries]
        shifts = np.repeat(at, counts) - places
        wanted = []
        for size in self.firsts:
            sizes = np.minimum(self.lengths, size)
            budgets = np.minimum((EDITS * sizes).astype(np.int64), (sizes - GRAM) // GRAM)
            needed = sizes - GRAM + 1 - GRAM * budgets
            # Each edit moves what follows by one character at most, so a region's matches lie in one of two half-overlapping bands.
            widths = budgets[owners] + 1
            for half in (0, 1):
                bands = (shifts + half * widths) // (2 * widths)
                order = np.lexsort((places, bands, owners))
                o, b = owners[order], bands[order]
                new = np.concatenate([[True], (o[1:] != o[:-1]) | (b[1:] != b[:-1])])
                starts = np.flatnonzero(new)
                enough = np.flatnonzero(np.diff(np.append(starts, total)) >= needed[o[starts]])
                if len(enough):
                    wanted.append(self._likely(size, sizes, budgets, needed, half, o[starts], b[starts], np.cumsum(new) - 1, places[order], enough))
        rows = np.concatenate([np.zeros((0, 3), dtype=np.int64), *wanted])
        if len(rows):
            self._compare(found, units, rows)
        return found

    def _likely(self, size, sizes, budgets, needed, half, owners, bands, group, places, enough):
        """Parts that share enough q-grams within a band, as rows of their numbers and the first and last place of the region."""
        span = int(self.lengths.max()) + size + 1
        # Entries come sorted by group and place; a q-gram of an item may be in the text more than once.
        shared = group * span + places
        shared = shared[np.concatenate([[True], shared[1:] != shared[:-1]])]
        counts, first = self.firsts[size]
        owner = owners[enough]
        n = counts[owner]
        part = np.repeat(first[owner] - np.cumsum(n) + n, n) + np.arange(n.sum())
        owner, start, length = self.parts[part].T
        band, base = np.repeat(bands[enough], n), np.repeat(enough, n) * span + start
        held = np.searchsorted(shared, base + length - GRAM, "right") - np.searchsorted(shared, base)
        most = budgets[owner]
        low = start + (2 * band - half) * (most + 1) - most
        rows = np.stack([part, np.maximum(0, low), low + 2 * (most + 1) + length + 2 * most], axis=1)
        return rows[held >= needed[owner]]

    def _compare(self, found, units, rows):
        """Note the fewest edits of each item's parts; parts with nearly one region are compared at once, equal ones once."""
        rows = rows[np.argsort(rows[:, 1], kind="stable")]
        changes = np.flatnonzero(np.diff(rows[:, 1] // REGION)) + 1
        for group in np.split(rows, changes):
            region = units[group[0, 1] : group[:, 2].max()]
            distinct: dict[bytes, set[int]] = {}
            for owner, start, length in self.parts[np.unique(group[:, 0])].tolist():
                item, own = self.items[owner]
                if found.get(item) != 0:
                    distinct.setdefault(own[start : start + length].tobytes(), set()).add(item)
            parts = [np.frombuffer(part, dtype=np.uint16) for part in distinct]
            edits = [n for i in range(0, len(parts), PARTS_AT_ONCE) for n in fewest_edits(parts[i : i + PARTS_AT_ONCE], region).tolist()]
            for part, items, fewest in zip(parts, distinct.values(), edits):
                if fewest <= budget(len(part)):
                    for item in items:
                        found[item] = min(fewest, found.get(item, fewest))


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """``id_col``, ``item_col`` and ``edits`` for each benchmark item found in a document.

    An item counts as found if one of its parts (see ``PARTS``, or the whole
    item if shorter) occurs with at most ``EDITS`` edits per character, so any
    passage of 99 characters copied verbatim does. Items of under 50
    characters may have an edit less. Case, punctuation and white space are
    ignored. Items of fewer than ``GRAM`` letters and digits are found where
    they stand as they are, case aside. Items without any, null and empty texts match
    nothing; repeated rows are searched each.
    """
    items = benchmark.select(F.col(item_col).alias("item"), whole_text(item_text_col).alias("text"))
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = size // CHARACTERS_PER_PASS + 1
    item_type = benchmark.schema[item_col].dataType.simpleString()
    found = None
    for number in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == number).collect()
        one = _search(documents, [(r.item, r.text) for r in rows], item_type, id_col, text_col)
        found = one if found is None else found.unionByName(one)
    return found.select(id_col, F.col("leak.item").alias(item_col), F.col("leak.edits").alias("edits"))


def _search(documents, items, item_type, id_col, text_col):
    def start():
        known = Items(items)
        return lambda texts: [[[{"item": i, "edits": e} for i, e in known.leaks(text).items()] for text in texts]]

    leaks = map_texts(documents, id_col, text_col, f"leaks array<struct<item:{item_type},edits:int>>", start)
    return leaks.select(id_col, F.explode("leaks").alias("leak"))


def leaked_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return find_leaks(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
