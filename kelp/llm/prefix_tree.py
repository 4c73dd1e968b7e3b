"""The tree of openings that conversations share, with totals over its subtrees.

Every distinct sequence of first turns is a node; conversations that start with
it are its members. A node is named by its smallest member and its depth.

1. Turns are numbered and their hashes summed up along each conversation, which
   gives every opening a number of its own. Both are done in blocks, so a very
   long conversation is spread over many tasks.
2. Totals over subtrees come from a centroid decomposition. In each component
   the node is taken out below which just over half of the others lie. What it
   has below it is summed up and added to the nodes from it to the component's
   top; these are the ones that have at least half of the component below them.
   Each of its children then heads a component of its own. All components are
   split at once, so the number of steps grows with the logarithm of the number
   of nodes, whatever the tree's shape. Components that fit in a task are
   summed up there.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kelp.llm.blocks import map_groups
from kelp.llm.busy import with_facts
from kelp.llm.texts import stored, whole_text
from kelp.operators.ordered import count_rows, running_aggregates, sum_of

#: Turns, and identifiers, that are put in order at once.
PER_BLOCK = 4096
#: Components of up to so many nodes are summed up in one task.
NODES_PER_TASK = 4096
#: There are never more components above that size than this, so their few facts can be sent to every task.
MOST_COMPONENTS = 100_000


def numbered_turns(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``conv, place, role, text``: each conversation's turns, numbered from 1.

    The order is that of ``turn_col``, null first; equal ones go by role, then
    text. Null roles and texts are empty. Turns without conversation are left out.
    """
    given = turns.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).alias("conv"),
        F.struct(F.col(turn_col).cast("long").alias("turn"), whole_text(role_col).alias("role"), whole_text(text_col).alias("text")).alias("said"),
    )
    block = F.coalesce(F.floor(F.col("said.turn") / PER_BLOCK), F.lit(-(2**63))).cast("long")
    placed = running_aggregates(given, ["conv"], "said", [count_rows("place")], block_of=block)
    return placed.select("conv", F.col("place").cast("long").alias("place"), "said.role", "said.text")


def openings(turns: DataFrame) -> DataFrame:
    """``conv, depth, opening, before, chars`` for each first part of each of the numbered turns' conversations.

    ``opening`` is the sum of 93-bit hashes of the turns with their numbers, so
    equal sequences have equal sums, and ``before`` is that of the part
    without its last turn, whose length in code points is ``chars``.
    """
    digest = F.sha2(F.concat_ws(":", F.col("place"), F.length("role"), "role", "text"), 256)
    high, low = (F.conv(F.substring(digest, at, 15), 16, 10).cast("decimal(20,0)") for at in (1, 16))
    number = (high * F.lit(2**33).cast("decimal(10,0)") + F.pmod(low, F.lit(2**33).cast("decimal(10,0)"))).cast("decimal(28,0)")
    hashed = stored(turns.select("conv", "place", number.alias("number"), F.length("text").cast("long").alias("chars")), "turns")
    summed = running_aggregates(hashed, ["conv"], "place", [sum_of("number", "opening")], block_size=PER_BLOCK)
    return summed.select("conv", F.col("place").alias("depth"), "opening", (F.col("opening") - F.col("number")).alias("before"), "chars")


def _joined_hashes(ends: DataFrame) -> DataFrame:
    """``owner, depth, ends_sha256`` of the ascending, comma-joined ``conv`` of each node in ``ends``."""
    block = F.floor(F.col("conv") / PER_BLOCK).alias("block")
    part = F.array_join(F.transform(F.array_sort(F.collect_list("conv")), lambda c: c.cast("string")), ",")
    parts = ends.groupBy("owner", "depth", block).agg(part.alias("part"))
    schema = "owner long, depth long, ends_sha256 string"

    def run(batches):
        # Rows come sorted by node and block; a node may go on in the next batch.
        node = held = None
        for batch in batches:
            made = []
            for owner, depth, text in zip(*(batch.column(c).to_pylist() for c in ("owner", "depth", "part"))):
                if (owner, depth) == node:
                    held.update(b"," + text.encode())
                    continue
                if node:
                    made.append((*node, held.hexdigest()))
                node, held = (owner, depth), hashlib.sha256(text.encode())
            yield _batch(made)
        if node:
            yield _batch([(*node, held.hexdigest())])

    def _batch(rows):
        columns = list(zip(*rows)) or [(), (), ()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))], ["owner", "depth", "ends_sha256"])

    return parts.repartition("owner", "depth").sortWithinPartitions("owner", "depth", "block").mapInArrow(run, schema)


def _summed(values: list[str]):
    """Totals below each node of whole components, for ``map_groups``."""

    def work(part: dict[str, np.ndarray]):
        owner, depth = part["owner"], part["depth"]
        at = {node: i for i, node in enumerate(zip(owner.tolist(), depth.tolist()))}
        above = [at.get(node, -1) for node in zip(part["parent"].tolist(), (depth - 1).tolist())]
        same = [top == up for top, up in zip(zip(part["top"].tolist(), part["top_depth"].tolist()), zip(owner.tolist(), depth.tolist()))]
        totals = [part[v].tolist() for v in values]
        for i in np.argsort(-depth, kind="stable").tolist():
            if not same[i]:
                for total in totals:
                    total[above[i]] += total[i]
        added = [(np.array(t, dtype=np.int64) + part[f"{v}_added"]).tolist() for t, v in zip(totals, values)]
        return zip(owner.tolist(), depth.tolist(), *added)

    return work


def subtree_totals(nodes: DataFrame, paths: DataFrame, values: list[str]) -> DataFrame:
    """``owner, depth`` and, for each of ``values``, its total over the node and all below it.

    ``nodes`` has ``owner, depth, parent`` (the parent's owner; null for the
    top node), ``size`` (nodes in the subtree) and the values. ``paths`` has
    ``conv, depth, owner, parent`` for every node that an owner's conversation
    passes through.
    """
    count = nodes.count()
    limit = max(NODES_PER_TASK, count // MOST_COMPONENTS)
    start = nodes.groupBy().agg(F.min_by("owner", "depth").alias("top"), F.min("depth").alias("top_depth"))
    left = nodes.crossJoin(F.broadcast(start)).withColumns({f"{v}_added": F.lit(0).cast("long") for v in values})
    component, done = ["top", "top_depth"], []
    columns = left.columns

    def finish(small: DataFrame) -> DataFrame:
        rows = small.withColumn("parent", F.coalesce("parent", F.lit(0))).drop("size")
        return map_groups(rows, component, _summed(values), "owner long, depth long, " + ", ".join(f"{v} long" for v in values), together=limit)

    largest = count
    while largest > limit:
        # The top of a component has all of it below.
        sizes = left.groupBy(*component).agg(F.max("size").alias("total")).where(F.col("total") > limit)
        large = left.join(F.broadcast(sizes), component)
        done.append(finish(left.join(F.broadcast(sizes), component, "left_anti")))
        middle = large.where(2 * F.col("size") >= F.col("total")).groupBy(*component)
        centre = stored(middle.agg(F.min(F.struct("size", "owner", "depth")).alias("centre"), F.first("total").alias("total")), "centres")
        large = left.join(F.broadcast(centre), component)
        # Whether a node lies below the centre depends on its owner's conversation alone.
        deeper = F.col("depth") > F.col("centre.depth")
        sums = [F.sum(F.when(deeper, F.col(v)).otherwise(0)).alias(v) for v in values]
        owners = large.groupBy(*component, "owner").agg(F.count("*").alias("rows"), F.first("centre").alias("centre"), *sums)
        next_down = paths.select(F.col("conv").alias("owner"), (F.col("depth") - 1).alias("at"), F.col("owner").alias("child"), F.col("parent").alias("passes"))
        owners = owners.withColumn("at", F.col("centre.depth")).join(next_down, ["owner", "at"])
        below = stored(owners.where(F.col("passes") == F.col("centre.owner")).drop("passes", "at", "centre"), "below")
        sums = below.groupBy(*component).agg(*[F.sum(v).alias(f"{v}_below") for v in values])
        placed = with_facts(large, below.select(*component, "owner", "rows", "child"), [*component, "owner"], "rows", count)
        placed = stored(placed.join(F.broadcast(sums), component, "left"), "split")
        is_centre = (F.col("owner") == F.col("centre.owner")) & (F.col("depth") == F.col("centre.depth"))
        own = placed.where(is_centre)
        found = {v: F.col(v) + F.col(f"{v}_added") + F.coalesce(f"{v}_below", F.lit(0)) for v in values}
        done.append(own.select("owner", "depth", *[total.cast("long").alias(v) for v, total in found.items()]))
        # The centre's own values belong to the totals that the nodes above it get.
        centres = own.select(*component, *[(F.col(v) + F.coalesce(f"{v}_below", F.lit(0))).alias(f"{v}_part") for v in values])
        others = placed.where(~is_centre).join(F.broadcast(centres), component)
        under = F.col("child").isNotNull() & deeper
        above = 2 * F.col("size") >= F.col("total")
        changed = {f"{v}_added": F.col(f"{v}_added") + F.when(above, F.col(f"{v}_part")).otherwise(0) for v in values}
        changed["size"] = F.col("size") - F.when(above, F.col("centre.size")).otherwise(0)
        changed["top"] = F.when(under, F.col("child")).otherwise(F.col("top"))
        changed["top_depth"] = F.when(under, F.col("centre.depth") + 1).otherwise(F.col("top_depth"))
        left = stored(others.withColumns(changed).select(*columns), "tree")
        largest = left.agg(F.max("size")).first()[0] or 0
    done.append(finish(left))
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, **columns: str) -> DataFrame:
    """One row per node of the tree of shared openings of ``turns``.

    ``conv_id`` is the node's smallest member and ``depth`` its number of
    turns, from the root with 0; ``parent_conv_id`` is the parent's smallest member, null for
    the root; ``n_convs`` counts members and ``n_children`` children.
    ``n_leaves`` counts the nodes without children in the subtree, the node
    included. ``saved_tokens`` sums up over the subtree the code points that
    need not be stored again: those of a node's last text, for each member but
    one. ``ends_sha256`` is the hash of the ascending, comma-joined members
    that end at the node (none: of an empty string).

    ``conversations`` may name, in its first column, further conversations,
    which may have no turns. Identifiers are whole numbers. Columns of
    ``turns`` are named as for ``numbered_turns``; others are ignored.
    Repeated turns count as said twice. Without conversations there is no node.
    """
    places = stored(openings(numbered_turns(turns, **columns)), "openings")
    convs = places.groupBy("conv").agg(F.max("depth").alias("length"))
    if conversations is not None:
        known = conversations.select(F.col(conversations.columns[0]).alias("conv")).where("conv is not null")
        convs = convs.unionByName(known.withColumn("length", F.lit(0).cast("long"))).groupBy("conv").agg(F.max("length").alias("length"))
    convs = stored(convs, "conversations")
    count, turn_count, lowest = *convs.agg(F.count("*"), F.sum("length")).first(), convs.agg(F.min("conv")).first()[0]
    turn_count = turn_count or 0

    shared = places.groupBy("depth", "opening").agg(F.min("conv").alias("owner"), F.count("*").alias("n_convs"), F.max("chars").alias("chars"))
    shared = stored(shared, "nodes")
    owned = stored(with_facts(places.select("conv", "depth", "opening"), shared.drop("chars").withColumn("rows", F.col("n_convs")), ["depth", "opening"], "rows", turn_count), "owners")
    up = owned.select("conv", (F.col("depth") + 1).alias("depth"), F.col("owner").alias("parent"))
    paths = owned.select("conv", "depth", "owner").join(up, ["conv", "depth"], "left")
    paths = stored(paths.withColumn("parent", F.when(F.col("depth") == 1, F.lit(lowest)).otherwise(F.col("parent"))), "paths")

    # A conversation owns the last part of its path. All of it lies below every node on the path before.
    own = paths.groupBy("conv").agg(F.count(F.when(F.col("owner") == F.col("conv"), 1)).alias("owns"), F.max("depth").alias("length"))
    held = with_facts(paths, own.withColumn("rows", F.col("length")), ["conv"], "rows", turn_count)
    below = F.least("owns", F.col("length") - F.col("depth") + 1)
    sizes = held.groupBy("owner", "depth").agg(F.sum(below).alias("size"))
    parents = paths.where("owner = conv").select("owner", "depth", "parent")
    nodes = shared.select("owner", "depth", "n_convs", "chars").join(parents, ["owner", "depth"]).join(sizes, ["owner", "depth"])
    root = convs.where(F.col("conv") == lowest).select(
        F.col("conv").alias("owner"), F.lit(0).cast("long").alias("depth"), F.lit(count).cast("long").alias("n_convs"), F.lit(0).cast("long").alias("chars"), F.lit(None).cast("long").alias("parent"), F.lit(shared.count() + 1).cast("long").alias("size")
    )
    nodes = nodes.unionByName(root)
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("owner"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, ["owner", "depth"], "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    values = {"n_leaves": (F.col("n_children") == 0).cast("long"), "saved_tokens": (F.col("n_convs") - 1) * F.col("chars")}
    nodes = stored(nodes.withColumns(values), "tree")
    totals = subtree_totals(nodes.select("owner", "depth", "parent", "size", *values), paths, list(values))

    last = paths.select("conv", "depth", "owner").join(convs.select("conv", F.col("length").alias("depth")), ["conv", "depth"])
    turnless = convs.where("length = 0").select("conv", F.col("length").alias("depth"), F.lit(lowest).alias("owner"))
    ends = _joined_hashes(last.unionByName(turnless))
    whole = nodes.drop(*values).join(totals, ["owner", "depth"]).join(ends, ["owner", "depth"], "left")
    return whole.select(
        F.col("owner").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    )
