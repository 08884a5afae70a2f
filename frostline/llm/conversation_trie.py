"""A prefix trie of conversations: which openings they share, and how many tokens sharing saves.

A node stands for a distinct sequence of first turns, the root for no turn at all. The trie is built by the van
Emde Boas recursion. Sequences are cut at half of their depth. The prefix before a cut gets a name, and the names
stand for the upper trie's leaves, from which the lower forests grow; both halves are cut again in the same way,
all halves of one size at once, down to segments of ``SEGMENT`` turns. Totals take the way back: what a
lower half adds up to is grafted onto the cut above it, and so reaches every node on its path.

So a conversation of a million turns needs twenty small steps and no task that holds it, and an opening that all
conversations share is a grouped sum like any other.

Defined results: turns are in order of ``turn``, missing ones first, then of role and text; missing roles and
texts are empty; repeated rows are turns of their own; rows without a conversation id are left out; other columns
are ignored. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frostline.llm.common import checkpointed, stored
from frostline.session import partitions_for

#: Turns that are handled together at the end of the recursion.
SEGMENT = 32
#: The name of the root.
ROOT = ""
#: Parents with more than this share of all nodes as children are joined by a broadcast; there are at most 1,000.
BUSY_PARENT = 0.001
#: Conversation ids in a piece of a list of ids: 2 to this power.
IDS_BITS = 12


def turn_steps(turns: DataFrame) -> DataFrame:
    """The turns in order: ``conv_id``, ``depth`` (from 1), ``step`` (a digest of role and text), ``chars`` of the text.

    Turns are sorted over all partitions, so a conversation can span several of them.
    """
    order = ["conv_id", "turn", "role", "text"]
    whole = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))).dropna(subset="conv_id")
    placed = whole.repartitionByRange(partitions_for(turns), *order).sortWithinPartitions(*order)
    placed = placed.select(
        F.col("conv_id").cast("bigint"),
        F.md5(F.concat_ws(":", F.length("role"), "role", "text")).alias("step"),
        F.length("text").alias("chars"),
        F.spark_partition_id().alias("part"),
        F.monotonically_increasing_id().alias("at"),
    )
    placed = stored(placed, "turns-in-order")
    # one row for each partition that a conversation reaches into
    pieces = placed.groupBy("conv_id", "part").agg(F.min("at").alias("first"), F.count("at").alias("n"))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)) + 1 - F.col("first")).drop("first", "n")
    return placed.join(pieces, ["conv_id", "part"]).select("conv_id", (F.col("at") + F.col("before")).alias("depth"), "step", "chars")


def carried_over(segments: DataFrame, last: int, joined: Callable[[Column, Column], Column], nothing: Column, down: bool) -> DataFrame:
    """What the segments before (``down``) or after each segment of a conversation come to: conv_id, segment, carried.

    ``segments`` has ``conv_id``, ``segment`` (up to ``last``) and ``value``; ``joined`` combines an upper and a lower value.
    Segments that ``nothing`` comes before or after may have no row.
    """
    halves, levels = segments.select("conv_id", F.col("segment").alias("block"), "value"), []
    while last:
        half = lambda odd: F.max(F.when(F.col("block") % 2 == odd, F.col("value")))
        pairs = halves.groupBy("conv_id", F.expr("block DIV 2").alias("whole")).agg(half(0).alias("upper"), half(1).alias("lower"))
        # a lone first half has nothing to pass on and nothing to receive
        levels.append(checkpointed(pairs.where("lower IS NOT NULL OR whole > 0")))
        value = F.when(F.col("lower").isNull(), F.col("upper")).otherwise(joined(F.col("upper"), F.col("lower")))
        halves, last = levels[-1].select("conv_id", F.col("whole").alias("block"), value.alias("value")), last // 2
    around = levels[-1].select("conv_id", "whole", nothing.alias("carried")).limit(0)
    for pairs in reversed(levels):
        cut = pairs.join(around, ["conv_id", "whole"], "left").withColumn("carried", F.coalesce("carried", nothing))
        passed = joined(F.col("carried"), F.col("upper")) if down else joined(F.col("lower"), F.col("carried"))
        upper, lower = (F.col("carried"), passed) if down else (F.when(F.col("lower").isNull(), F.col("carried")).otherwise(passed), F.col("carried"))
        around = cut.select("conv_id", F.explode(F.array(
            F.struct((F.col("whole") * 2).alias("whole"), upper.alias("carried")),
            F.struct((F.col("whole") * 2 + 1).alias("whole"), lower.alias("carried")),
        )).alias("half")).select("conv_id", "half.*")
    return around.withColumnRenamed("whole", "segment")


def _paths(steps: DataFrame) -> tuple[DataFrame, int]:
    """Every prefix of every conversation: conv_id, segment, depth, name, parent, chars; and the last segment's number."""
    segment = F.expr(f"(depth - 1) DIV {SEGMENT}").alias("segment")
    turns = F.array_sort(F.collect_list(F.struct("depth", "step", "chars"))).alias("turns")
    segments = stored(steps.groupBy("conv_id", segment).agg(turns), "segments")
    last = segments.agg(F.max("segment")).first()[0] or 0
    before = F.lit(ROOT)
    if last:
        name = F.expr("md5(array_join(turns.step, ''))").alias("value")
        cuts = carried_over(segments.select("conv_id", "segment", name), last, lambda a, b: F.md5(F.concat(a, b)), before, down=True)
        segments, before = segments.join(cuts, ["conv_id", "segment"], "left"), F.coalesce("carried", before)
    named = segments.withColumn("before", before).withColumn(
        "names", F.expr("transform(turns, (t, i) -> md5(concat(before, array_join(slice(turns.step, 1, i + 1), ''))))")
    )
    above = F.lit(ROOT)
    if last:
        named = stored(named.select("conv_id", "segment", "turns", "names"), "named-segments")
        ends = named.select("conv_id", (F.col("segment") + 1).alias("segment"), F.element_at("names", -1).alias("above"))
        named, above = named.join(ends, ["conv_id", "segment"], "left"), F.coalesce("above", above)
    parents = F.concat(F.array(above), F.col("names"))
    rows = F.arrays_zip("turns", "names", F.slice(parents, 1, F.size("names")).alias("parents"))
    rows = named.select("conv_id", "segment", F.explode(rows).alias("row"))
    return rows.selectExpr("conv_id", "segment", "row.turns.depth", "row.names AS name", "row.parents AS parent", "row.turns.chars"), last


def _with_parent_ids(nodes: DataFrame, total: int) -> DataFrame:
    """``nodes`` with ``parent_conv_id``. Children of busy parents stay where they are; the others meet theirs by a shuffle."""
    busy = nodes.where(F.col("n_children") > BUSY_PARENT * total)
    ids = lambda parents: parents.select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    at_once = nodes.join(F.broadcast(ids(busy)), "parent", "left")
    rest = at_once.where("parent_conv_id IS NULL").drop("parent_conv_id")
    return at_once.where("parent_conv_id IS NOT NULL").unionByName(rest.join(ids(nodes), "parent", "left"))


def _id_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined, ascending ids of each name: name, ends_sha256.

    Tasks get the ids in short pieces, in order, and hold one hash state at a time.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for name, ids in zip(batch["name"].to_pylist(), batch["ids"].to_pylist()):
                if name == current:
                    state.update(b",")
                else:
                    done += [(current, state.hexdigest())] if state else []
                    current, state = name, hashlib.sha256()
                state.update(ids.encode())
            yield out(done)
        yield out([(current, state.hexdigest())] if state else [])

    def out(rows: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.string()) for k in (0, 1)], names=["name", "ends_sha256"])

    piece = F.shiftright("conv_id", IDS_BITS).alias("piece")
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    pieces = ends.groupBy("name", piece).agg(ids)
    return pieces.repartition("name").sortWithinPartitions("name", "piece").select("name", "ids").mapInArrow(task, "name string, ends_sha256 string")


def prefix_trie(steps: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per node of the trie.

    ``steps`` comes from ``turn_steps``; ``conversations`` has every ``conv_id`` once, also of those without turns.
    A node is known by ``conv_id``, the smallest conversation that starts with it, and ``depth``; the root's
    ``parent_conv_id`` is null. ``n_convs`` conversations start with the node, it has ``n_children``, and its subtree has
    ``n_leaves``. ``saved_tokens`` are the characters that need not be read again in its subtree if
    shared turns are read once. ``ends_sha256`` is a digest of the ids of conversations that end here.
    """
    root = conversations.selectExpr("conv_id", "0L AS segment", "0L AS depth", f"'{ROOT}' AS name", "CAST(NULL AS STRING) AS parent", "0 AS chars")
    rows, last = _paths(steps)
    paths = stored(rows.unionByName(root), "conversation-paths")
    nodes = paths.groupBy("name", "parent", "depth", "chars").agg(F.min("conv_id").alias("conv_id"), F.count("conv_id").alias("n_convs"))
    children = nodes.groupBy(F.col("parent").alias("name")).agg(F.count("conv_id").alias("n_children"))
    nodes = stored(nodes.join(children, "name", "left").fillna(0, "n_children"), "trie-nodes")

    # each node's own figures lie on the path of the conversation that it is known by
    own = nodes.select("conv_id", "depth", (F.col("n_children") == 0).cast("bigint").alias("leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"))
    paths = paths.join(own, ["conv_id", "depth"], "left").fillna(0, ["leaves", "saved"])
    below = Window.partitionBy("conv_id", "segment").orderBy(F.desc("depth"))
    totals = {c: F.sum(c).over(below) for c in ("leaves", "saved")}
    grafted = paths.select("conv_id", "segment", "name", "depth", *(total.alias(c) for c, total in totals.items()))
    if last:
        value = F.struct(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")).alias("value")
        add = lambda a, b: F.struct(*((a[c] + b[c]).alias(c) for c in totals))
        nothing = F.struct(*(F.lit(0).cast("bigint").alias(c) for c in totals))
        lower = carried_over(paths.groupBy("conv_id", "segment").agg(value), last, add, nothing, down=False)
        grafted = grafted.join(lower, ["conv_id", "segment"], "left").withColumns({c: F.col(c) + F.coalesce(F.col("carried")[c], F.lit(0)) for c in totals})
    sums = grafted.groupBy("name").agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    ends = _id_digests(paths.groupBy("conv_id").agg(F.max(F.struct("depth", "name")).alias("end")).select("end.name", "conv_id"))
    return (
        _with_parent_ids(nodes, nodes.count())
        .join(sums, "name")
        .join(ends, "name", "left")
        .fillna(hashlib.sha256().hexdigest(), "ends_sha256")
        .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
    )
