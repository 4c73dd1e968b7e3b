"""Ranked search for many queries in all documents, skipping what cannot rank.

1. Documents are cut into blocks. Each block keeps, for every word of a query,
   the documents that hold it and how often.
2. Words are weighed by how many documents of the whole table hold them. In
   each block every word has a greatest possible impact. Words of a query are
   taken in pairs, and for the documents that hold both words of a pair the
   greatest joint impact is stored. It is mostly less than the sum of the two, as a
   document seldom is the best one for both.
3. A query adds up the bounds of its pairs. Blocks, and within them documents,
   that cannot reach the lowest score that still ranks are left out; the others
   get exact scores. Every task keeps the best of its blocks for each query,
   and these are merged.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from kelp.llm.texts import read_table, stored, whole_text

DOCUMENTS_PER_BLOCK = 4096
#: A block is closed early beyond so many entries.
ENTRIES_PER_BLOCK = 2_000_000
#: Characters of queries that are searched for at once.
CHARACTERS_PER_PASS = 5_000_000
#: Lists of results that are merged at once.
LISTS_PER_MERGE = 1024

#: Bytes of words: digits, letters, with A-Z lowered, and all of what is not ASCII. Others separate words.
_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def words(text: str) -> list[bytes]:
    """The words of a text, in UTF-8."""
    return text.encode().translate(_BYTES).split()


def index_blocks(documents: DataFrame, vocabulary: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """Blocks of documents with ``ids``, ``lengths``, and the entries of each word of ``vocabulary``.

    ``terms`` and ``holders`` list the words present and how many documents
    hold each; ``places`` and ``times`` give these documents' places in the
    block and the word's occurrences, one word after the other. Documents
    without words are left out.
    """
    given = documents.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"))
    ids = T.ArrayType(given.schema["id"].dataType)
    schema = T.StructType([T.StructField("ids", ids), *T.StructType.fromDDL("lengths array<long>, terms array<int>, holders array<int>, places binary, times binary").fields])
    arrow = to_arrow_schema(schema)

    def run(batches):
        def block():
            order = np.argsort(np.array(terms, dtype=np.int32), kind="stable")
            present, holders = np.unique(np.array(terms, dtype=np.int32), return_counts=True)
            columns = [names, lengths, present, holders, np.array(places, np.uint16)[order].tobytes(), np.array(times, np.uint32)[order].tobytes()]
            return pa.RecordBatch.from_arrays([pa.array([c], f.type) for c, f in zip(columns, arrow)], schema=arrow)

        names, lengths, terms, places, times = [], [], [], [], []
        for batch in batches:
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                held = words(text)
                if not held:
                    continue
                counts = Counter(held)
                for word in counts.keys() & vocabulary.keys():
                    terms.append(vocabulary[word])
                    places.append(len(names))
                    times.append(counts[word])
                names.append(name)
                lengths.append(len(held))
                if len(names) == DOCUMENTS_PER_BLOCK or len(terms) > ENTRIES_PER_BLOCK:
                    yield block()
                    names, lengths, terms, places, times = [], [], [], [], []
        if names:
            yield block()

    return given.mapInArrow(run, schema)


class Query:
    """A query's words as pairs, the heaviest first, with the times each occurs in it; and its best documents so far."""

    def __init__(self, terms: Counter, weights: dict[int, int], k: int):
        known = sorted((t for t in terms if weights.get(t)), key=lambda t: (-weights[t] * terms[t], t))
        factors = [(t, weights[t] * terms[t]) for t in known]
        self.pairs = [tuple(factors[i : i + 2]) for i in range(0, len(factors), 2)]
        self.k, self.best, self.least = k, [], 1

    def add(self, scores: list[int], ids: list) -> None:
        """Merge documents into the best ones; equal scores go by identifier, null last."""
        self.best = sorted([*self.best, *zip(scores, ids)], key=lambda x: (-x[0], x[1] is None, x[1]))[: self.k]
        if len(self.best) == self.k:
            self.least = self.best[-1][0]


class Block:
    """One block's entries with their impacts, and the greatest joint impacts of pairs of words."""

    def __init__(self, row: dict, documents: int, words: int):
        self.ids = row["ids"]
        norms = np.array([75 + 25 * n * documents // words for n in row["lengths"]], dtype=np.int64)
        places, times = np.frombuffer(row["places"], np.uint16), np.frombuffer(row["times"], np.uint32).astype(np.int64)
        impacts = 1_000_000_000 * times // (1000 * times + 12 * norms[places])
        ends = np.cumsum(row["holders"]).tolist()
        self.entries = {t: (places[a:b], impacts[a:b]) for t, a, b in zip(row["terms"], [0, *ends], ends)}
        self.most = {t: int(x.max()) for t, (_, x) in self.entries.items()}
        self.joint: dict[tuple, int] = {}

    def store_pairs(self, queries: list[Query]) -> None:
        """Store the bound of each pair in the block: of both words' joint impact, and of each word alone."""
        impact = np.zeros(len(self.ids), dtype=np.int64)
        for pair in {p for q in queries for p in q.pairs}:
            present = [(t, f) for t, f in pair if t in self.entries]
            bound = max((f * self.most[t] for t, f in present), default=0)
            if len(present) == 2:
                (a, f), (b, g) = sorted(present, key=lambda x: len(self.entries[x[0]][0]))
                (some, x), (others, y) = self.entries[a], self.entries[b]
                impact[some] = f * x
                shared = impact[others]
                both = shared > 0
                if both.any():
                    bound = max(bound, int((shared[both] + g * y[both]).max()))
                impact[some] = 0
            self.joint[pair] = bound

    def search(self, query: Query) -> None:
        """Merge the block's documents that rank into the query's best."""
        pairs = sorted((p for p in query.pairs if self.joint[p]), key=lambda p: -self.joint[p])
        # What a document can score at most if it holds none of the pairs before.
        left = np.cumsum([0, *[self.joint[p] for p in reversed(pairs)]])[::-1].tolist()
        if not pairs or left[0] < query.least:
            return
        needed = sum(rest >= query.least for rest in left)
        scores = np.zeros(len(self.ids), dtype=np.int64)
        for pair in pairs[:needed]:
            for term, factor in pair:
                if term in self.entries:
                    places, impacts = self.entries[term]
                    scores[places] += factor * impacts
        found = np.flatnonzero(scores)
        scores = scores[found]
        for at in range(min(needed, len(pairs)), len(pairs) + 1):
            kept = scores + left[at] >= query.least
            found, scores = found[kept], scores[kept]
            for term, factor in pairs[at] if at < len(pairs) else ():
                if term in self.entries:
                    places, impacts = self.entries[term]
                    near = np.minimum(np.searchsorted(places, found), len(places) - 1)
                    scores += np.where(places[near] == found, factor * impacts[near], 0)
        if len(scores) > query.k:
            kept = scores >= np.partition(scores, -query.k)[-query.k]
            found, scores = found[kept], scores[kept]
        if len(scores):
            query.add(scores.tolist(), [self.ids[i] for i in found.tolist()])


def _ranked(rows: DataFrame, groups: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*groups).orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _search(documents: DataFrame, queries: list[tuple], item_type: T.DataType, k: int, id_col: str, text_col: str) -> DataFrame:
    counted = [Counter(words(text)) for _, text in queries]
    vocabulary = {word: i for i, word in enumerate(sorted(set().union(*counted)))}
    terms = [Counter({vocabulary[w]: n for w, n in c.items()}) for c in counted]
    blocks = stored(index_blocks(documents, vocabulary, id_col, text_col), "search-index")
    totals = blocks.agg(F.sum(F.size("ids")), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n))).first()
    document_count, word_count = totals[0] or 0, totals[1] or 0
    held = blocks.select(F.explode(F.arrays_zip("terms", "holders")).alias("x")).groupBy("x.terms").agg(F.sum("x.holders").alias("holders"))
    # As many rows as the queries have different words.
    weights = {t: math.floor(1000 * math.log((2 * document_count + 2) / (2 * n + 1))) for t, n in held.collect()}
    names = [name for name, _ in queries]
    id_type = blocks.schema["ids"].dataType.elementType
    schema = T.StructType([T.StructField("query", T.IntegerType()), T.StructField("item", item_type), T.StructField("id", id_type), T.StructField("score", T.LongType())])
    arrow = to_arrow_schema(schema)

    def run(batches):
        asked = [Query(t, weights, k) for t in terms]
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row, document_count, word_count)
                block.store_pairs(asked)
                for query in asked:
                    block.search(query)
        found = [(i, names[i], name, score) for i, q in enumerate(asked) for score, name in q.best]
        columns = list(zip(*found)) or [()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    best = blocks.mapInArrow(run, schema).withColumn("list", F.floor(F.spark_partition_id() / LISTS_PER_MERGE))
    return _ranked(_ranked(best, ["query", "list"], k), ["query"], k)


def ranked_search(
    documents: DataFrame,
    queries: DataFrame,
    k: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """``item_col, rank, id_col, score``: the ``k`` best documents for each query, exactly.

    A word weighs more the fewer documents hold it, and counts more the more
    often it occurs in a document and the shorter that is (BM25, in whole
    numbers). Documents without any word of a query are not listed; equal
    scores go by identifier, null last. Null, empty and blank texts hold no
    words. Equal rows of ``queries`` are one query; documents are ranked row by row.
    """
    asked = queries.select(F.col(item_col).alias("item"), whole_text(item_text_col).alias("text")).distinct()
    item_type = asked.schema["item"].dataType
    size = asked.agg(F.sum(F.length("text"))).first()[0] or 0
    passes, found = size // CHARACTERS_PER_PASS + 1, None
    for number in range(passes):
        rows = asked.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == number).collect()
        one = _search(documents, [(r.item, r.text) for r in rows], item_type, k, id_col, text_col)
        found = one if found is None else found.unionByName(one)
    return found.select(F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score")


def benchmark_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents that rank highest for each benchmark item."""
    return ranked_search(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
