"""Groups of near copies among documents, by MinHash signatures.

1. Each text becomes its set of word shingles and a signature of 48 minimum
   hashes, of which 16 bits are kept. Texts with equal sets are one from here
   on, however many there are.
2. Signatures are cut into 12 chunks of 4 values. Two signatures that differ in
   at most 23 values have a chunk that differs in at most one (pigeonhole), so
   every chunk is looked up with each of its values left out, and no such pair
   is missed. Of pairs with a similarity of exactly 0.8 about three in a million
   differ in more values.
3. Signatures that share a key are compared and linked into rough groups.
4. Within a rough group the texts' full sets are intersected. Links that hold
   there make the final groups.

Keys and groups with many members are cut into blocks, and every pair of
blocks is compared in a task of its own, so a large group is neither capped nor
gathered in one place. Tasks pass on a spanning forest, never all pairs.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import blake2b

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelp.llm.blocks import in_blocks, map_groups
from kelp.llm.components import components
from kelp.llm.shingles import shingle_sets
from kelp.llm.texts import map_texts, read_table, whole_text
from kelp.sources.outputs import materialize

VALUES, PER_CHUNK = 48, 4
#: Signatures with more different values are not linked. With two in every chunk, no key would be shared.
MOST_DIFFERENT = 2 * (VALUES // PER_CHUNK) - 1
SIGNATURES_PER_BLOCK = 1024
TEXTS_PER_BLOCK = 384

_SEEDS = np.random.default_rng(7).integers(1, 2**63, size=(2, VALUES), dtype=np.uint64) | np.uint64(1)


def signature(shingles: np.ndarray) -> bytes:
    """16 bits of each of the 48 minimum hashes of a set that is not empty."""
    out = np.empty(VALUES, dtype=np.uint16)
    for i in range(VALUES):
        out[i] = (((shingles ^ _SEEDS[0, i]) * _SEEDS[1, i]).min() >> np.uint64(20)) & np.uint64(0xFFFF)
    return out.tobytes()


def _described(documents: DataFrame, words: int, id_col: str, text_col: str) -> DataFrame:
    """``id, text_hash, n_shingles, digest, signature`` per row; no digest for a text without words."""

    def start():
        def work(texts):
            sets = list(shingle_sets(texts, words))
            digests = [blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
            return [list(map(len, sets)), digests, [signature(s) if len(s) else None for s in sets]]

        return work

    # The hash of the text tells rows apart that share an identifier.
    rows = documents.select(F.struct(F.col(id_col).alias("id"), F.xxhash64(whole_text(text_col)).alias("text_hash")).alias("row"), F.col(text_col).alias("text"))
    made = map_texts(rows, "row", "text", "n_shingles long, digest binary, signature binary", start)
    return made.select("row.id", "row.text_hash", "n_shingles", "digest", "signature")


def _link(rows: DataFrame, keys: list[str], linked: Callable[[dict[str, np.ndarray]], Callable[[int], np.ndarray]]) -> DataFrame:
    """Edges ``a, b`` of a spanning forest over the ``digest`` of each group's rows.

    ``linked`` prepares a group and returns a function from a row's number to
    a mask of the rows it is linked to.
    """

    def forest(part: dict[str, np.ndarray]):
        names, neighbours = part["digest"], linked(part)
        left = np.ones(len(names), dtype=bool)
        while left.any():
            waiting = [int(np.flatnonzero(left)[0])]
            left[waiting] = False
            while waiting and left.any():
                at = waiting.pop()
                new = np.flatnonzero(neighbours(at) & left)
                left[new] = False
                waiting += new.tolist()
                yield from ((names[at], names[i]) for i in new)

    return map_groups(rows, keys, forest, "a binary, b binary")


def _similar_signatures(part: dict[str, np.ndarray]):
    values = np.frombuffer(b"".join(part["signature"]), dtype=np.uint16).reshape(-1, VALUES)
    return lambda i: (values != values[i]).sum(axis=1) <= MOST_DIFFERENT


def _similar_sets(words: int, percent: int):
    def prepare(part: dict[str, np.ndarray]):
        sets = list(shingle_sets(part["text"].tolist(), words))
        sizes = np.array([len(s) for s in sets])
        _, numbers = np.unique(np.concatenate(sets), return_inverse=True)
        owners = np.repeat(np.arange(len(sets)), sizes)
        order = np.argsort(numbers, kind="stable")
        posted, first = owners[order], np.concatenate([[0], np.cumsum(np.bincount(numbers))])
        begin = np.concatenate([[0], np.cumsum(sizes)])

        def linked(i: int) -> np.ndarray:
            own = numbers[begin[i] : begin[i + 1]]
            counts = first[own + 1] - first[own]
            entries = np.repeat(first[own] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            shared = np.bincount(posted[entries], minlength=len(sets))
            return 100 * shared >= percent * (sizes + sizes[i] - shared)

        return linked

    return prepare


def near_copies(documents: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_shingles, component_id, kept`` per row of ``documents``.

    Two texts are linked if their sets of shingles of ``words`` words share at
    least ``percent`` (80 or more) of their union. ``component_id`` is the
    smallest identifier that links lead to, the row's own included, and
    ``kept`` marks that row. Null, empty and blank texts are linked to
    nothing. A row without identifier is kept only if no row that links lead to
    has one. Rows that share an identifier are judged by their own texts.
    """
    if percent < 80:
        raise ValueError("signatures are made for similarities of 80 percent and more")
    rows = materialize(_described(documents, words, id_col, text_col))
    sets = materialize(
        rows.where("digest is not null")
        .groupBy("digest")
        .agg(F.min(F.struct("id", "text_hash")).alias("row"), F.min("id").alias("id"), F.first("signature").alias("signature"))
    )
    size = 2 * PER_CHUNK
    keys = []
    for chunk in range(VALUES // PER_CHUNK):
        for gap in range(PER_CHUNK):
            kept = [F.substring("signature", 1 + size * chunk + 2 * i, 2) for i in range(PER_CHUNK) if i != gap]
            keys.append(F.xxhash64(F.lit(PER_CHUNK * chunk + gap), F.concat(*kept)))
    keyed = sets.select(F.explode(F.array(*keys)).alias("key"), "digest")
    candidates = in_blocks(keyed, "key", "digest", SIGNATURES_PER_BLOCK).join(sets.select("digest", "signature"), "digest")
    rough = materialize(components(_link(candidates, ["key", "low", "high"], _similar_signatures)))
    placed = in_blocks(rough.withColumnRenamed("node", "digest"), "component", "digest", TEXTS_PER_BLOCK)
    wanted = rough.select(F.col("node").alias("digest")).join(sets, "digest").select("digest", "row.id", "row.text_hash")
    texts = documents.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    found = texts.join(wanted, (texts["id"].eqNullSafe(wanted["id"])) & (texts["text_hash"] == wanted["text_hash"])).select("digest", "text")
    # Rows that are equal in identifier and text are one.
    found = found.groupBy("digest").agg(F.first("text").alias("text"))
    edges = _link(placed.join(found, "digest"), ["component", "low", "high"], _similar_sets(words, percent))
    groups = components(edges)
    named = sets.select("digest", "id").join(groups.withColumnRenamed("node", "digest"), "digest", "left")
    named = named.select("digest", "id", F.coalesce("component", "digest").alias("component"))
    lowest = named.groupBy("component").agg(F.min("id").alias("component_id"))
    named = named.join(lowest, "component").select("digest", "component_id")
    joined = rows.join(named, "digest", "left").withColumn("component_id", F.coalesce("component_id", "id"))
    return joined.select(F.col("id").alias(id_col), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def near_copy_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of near copies among all documents, by shingles of four words."""
    return near_copies(read_table(spark, source_dir, "documents"), words=4)
