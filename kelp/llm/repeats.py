"""Removing long strings that occur more than once, anywhere in the documents.

Every string of ``length`` bytes (a window) is tied to an anchor, its run of
24 bytes with the lowest hash. Equal windows have equal anchors at equal
distances, so windows are gathered in pieces that share their anchor and a
range of distances, and with these a common core of 100 bytes or more. Only
pieces whose core occurs again can hold a repeated window. Equal pieces are
merged and counted, and the suffix arrays of what is left, a bounded number of
pieces at a time, give the windows that start again elsewhere.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelp.llm.blocks import in_blocks, map_groups
from kelp.llm.suffixes import repeated_places
from kelp.llm.texts import ROWS_PER_CALL, read_table
from kelp.sources.outputs import materialize

ANCHOR = 24
PIECES_PER_BLOCK = 1500
#: A core with more than one in this many of the repeated pieces is joined in slices.
SLICES = 1000
#: Bytes whose windows are tied to anchors at once; windows do not end there.
CHUNK = 4_000_000

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 2**64)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_BYTES = np.random.default_rng(11).integers(0, 2**64, size=(2, 256), dtype=np.uint64)


class Hashes:
    """Hashes of any substring of a text, from sums over its beginnings."""

    def __init__(self, data: np.ndarray, family: int, powers: np.ndarray, inverses: np.ndarray):
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[family][data] * powers[: len(data)])])
        self.inverses = inverses

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        x = (self.sums[ends] - self.sums[starts]) * self.inverses[starts]
        x = (x ^ (x >> np.uint64(32))) * _MIX
        return x ^ (x >> np.uint64(29))


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.cumprod(np.append(np.uint64(1), np.full(size, f, dtype=np.uint64))) for f in (_FACTOR, _INVERSE))


def anchored_pieces(data: np.ndarray, length: int, powers=None) -> tuple[np.ndarray, ...]:
    """First window, number of windows, hash of the core and hash of the whole of each piece of a text."""
    found = []
    for at in range(0, max(0, len(data) - length + 1), CHUNK):
        found.append(_pieces_of_chunk(data[at : at + CHUNK + length - 1], at, length, powers))
    return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, np.int64),) * 4


def _pieces_of_chunk(data, offset, length, powers):
    powers, inverses = powers if powers and len(powers[0]) > len(data) else _powers(len(data))
    cores = Hashes(data, 0, powers, inverses)
    n, span = len(data) - length + 1, length - ANCHOR + 1
    grams = cores.of(np.arange(n + span - 1), np.arange(n + span - 1) + ANCHOR)
    # The place in the low bits makes the first of equal anchors the lowest.
    lowest = (grams & ~np.uint64((1 << 23) - 1)) | np.arange(len(grams), dtype=np.uint64)
    reach = 1
    while reach * 2 <= span:
        lowest = np.minimum(lowest[:-reach], lowest[reach:])
        reach *= 2
    lowest = np.minimum(lowest[:n], lowest[span - reach : span - reach + n])
    anchor = (lowest & np.uint64((1 << 23) - 1)).astype(np.int64)
    half = span // 2 + 1
    windows = np.arange(n)
    far = anchor - windows >= half
    new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (far[1:] != far[:-1])]))
    counts = np.diff(np.append(new, n))
    anchor, far = anchor[new], far[new]
    # What all windows at these distances from the anchor have in common.
    core_starts = np.where(far, anchor - half, anchor)
    core_ends = np.where(far, anchor + ANCHOR, anchor - half + 1 + length)
    wholes = Hashes(data, 1, powers, inverses).of(new, new + counts + length - 1)
    return new + offset, counts, cores.of(core_starts, core_ends).view(np.int64), wholes.view(np.int64)


def _text_bytes(rows: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id, copy, text`` with the text as bytes; ``copy`` tells apart rows that share an identifier."""
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    return rows.select(F.col(id_col).alias("id"), text.alias("text")).select("id", F.xxhash64("text").alias("copy"), "text")


def _pieces(texts: DataFrame, length: int) -> DataFrame:
    """``id, copy, start, windows, core, whole`` for the pieces of each text."""

    def run(batches):
        powers = _powers(200_000)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_PER_CALL):
                part = batch.slice(at, ROWS_PER_CALL)
                made = [anchored_pieces(np.frombuffer(t, np.uint8), length, powers) for t in part.column("text").to_pylist()]
                rows = pa.array(np.repeat(np.arange(len(made)), [len(m[0]) for m in made]))
                start, windows, core, whole = map(np.concatenate, zip(*made))
                columns = [part.column("id").take(rows), part.column("copy").take(rows), start.astype(np.int32), windows.astype(np.int32), core, whole]
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=["id", "copy", "start", "windows", "core", "whole"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(run, f"id {kind}, copy long, start int, windows int, core long, whole long")


def _cut(texts: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """``core, whole, piece`` with the bytes of the wanted pieces, each read from one text that has it."""
    places = wanted.groupBy("id", "copy").agg(F.collect_list(F.struct("core", "whole", "start", "windows")).alias("places"))
    found = texts.join(places, (texts["id"].eqNullSafe(places["id"])) & (texts["copy"] == places["copy"]))
    size = F.col("place.windows") + (length - 1)
    cut = found.select("text", F.explode("places").alias("place"))
    return cut.select("place.core", "place.whole", F.substring(F.col("text"), F.col("place.start") + 1, size).alias("piece"))


def repeated_windows(texts: DataFrame, length: int) -> DataFrame:
    """``id, copy, windows``: starts and ends (exclusive) of the runs of repeated windows of each text."""
    pieces = _pieces(texts, length)
    again = materialize(pieces.groupBy("core").agg(F.count("*").alias("times")).where("times > 1"))
    total = again.agg(F.sum("times")).first()[0] or 1
    # Fewer than SLICES cores can have such a share, so this table is always small.
    busy = again.where(F.col("times") * SLICES > total)
    busy = F.broadcast(busy.select("core", F.ceil(F.col("times") * SLICES / total).alias("slices")))
    slices = F.coalesce("slices", F.lit(1).cast("long"))

    def in_every_slice(rows: DataFrame) -> DataFrame:
        return rows.join(busy, "core", "left").withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), slices - 1))).drop("slices")

    sliced = pieces.join(busy, "core", "left").withColumn("slice", F.pmod(F.xxhash64("id", "copy", "start"), slices)).drop("slices")
    shared = materialize(sliced.join(in_every_slice(again.select("core")), ["core", "slice"]))
    merged = shared.groupBy("core", "whole").agg(F.count("*").alias("times"), F.min(F.struct("id", "copy", "start", "windows")).alias("first"))
    merged = materialize(merged.select("core", "whole", "times", "first.*"))
    bytes_of = _cut(texts, merged, length).dropDuplicates(["core", "whole"])
    blocks = in_blocks(merged.select("core", "whole", "times"), "core", "whole", PIECES_PER_BLOCK, least=1)

    def search(part):
        """Runs of repeated windows in pieces of one or more groups."""
        # A piece of a large group comes once for each pair of blocks, but must not repeat itself.
        pieces = {(c, w): (t, p) for c, w, t, p in zip(*(part[x].tolist() for x in ("core", "whole", "times", "piece")))}
        found = repeated_places([piece for _, piece in pieces.values()], length)
        for ((core, whole), (times, piece)), places in zip(pieces.items(), found):
            if times > 1:
                places = np.arange(len(piece) - length + 1)
            if len(places):
                cuts = np.flatnonzero(np.diff(places) > 1)
                yield from zip([core] * (len(cuts) + 1), [whole] * (len(cuts) + 1), places[np.append(0, cuts + 1)].tolist(), (places[np.append(cuts, len(places) - 1)] + 1).tolist())

    found = map_groups(
        blocks.join(bytes_of, ["core", "whole"]), ["core", "low", "high"], search, "core long, whole long, first int, last int", PIECES_PER_BLOCK
    )
    runs = found.groupBy("core", "whole").agg(F.collect_set(F.struct("first", "last")).alias("runs"))
    back = shared.join(in_every_slice(runs), ["core", "whole", "slice"]).select("id", "copy", "start", F.explode("runs").alias("run"))
    window = F.struct((F.col("start") + F.col("run.first")).alias("first"), (F.col("start") + F.col("run.last")).alias("last"))
    return back.groupBy("id", "copy").agg(F.collect_set(window).alias("windows"))


def remove_repeats(documents: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_bytes, n_removed, n_spans, kept`` per row of ``documents``.

    Each byte in a string of ``length`` bytes that also starts anywhere else,
    in the same text or another, is removed; strings may overlap and are
    judged on the input. ``kept`` holds the other bytes and ``n_spans``
    counts the removed runs. Null texts are empty; shorter ones stay whole.
    Repeated rows repeat each other.
    """
    texts = _text_bytes(documents, id_col, text_col)
    found = repeated_windows(texts, length)
    joined = texts.join(found, (texts["id"].eqNullSafe(found["id"])) & (texts["copy"] == found["copy"]), "left")
    rows = joined.select(texts["id"], texts["text"], "windows")

    def run(batches):
        for batch in batches:
            made = []
            for text, windows in zip(batch.column("text").to_pylist(), batch.column("windows").to_pylist()):
                change = np.zeros(len(text) + 1, dtype=np.int32)
                for w in windows or ():
                    change[w["first"]] += 1
                    change[w["last"] + length - 1] -= 1
                gone = np.cumsum(change[:-1]) > 0
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                made.append((len(text), len(text) - len(kept), spans, kept))
            columns = list(zip(*made)) or [()] * 4
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("id"), *map(pa.array, columns, kinds)], names=[id_col, "n_bytes", "n_removed", "n_spans", "kept"])

    kind = texts.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"`{id_col}` {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def repeat_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """What removing repeated strings of 200 bytes takes from each document."""
    found = remove_repeats(read_table(spark, source_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
