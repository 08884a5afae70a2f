"""Near duplicates by HyperMinHash.

Two texts are linked when their sets of five-word shingles have a Jaccard
similarity of at least 0.75; linked texts form classes.

1. Each set becomes a sketch of 128 registers. Shingles are dealt to registers by hash, again
   and again with new seeds until every register is filled, so short texts have full sketches
   too. A register keeps its minimum hash in 16 bits: the count of leading zeros and ten
   mantissa bits.
2. Texts with equal sets share a node, so copies are handled once, however many there are.
3. Bands of four registers are compared. Each band value links its nodes to one
   of them, picked at random per band. The similarity estimated from the registers, corrected
   for registers that agree by chance, drops links between texts with little in common.
4. The links join nodes into clusters of candidates. Within a cluster all full sets are compared, in
   blocks of ``BLOCK`` nodes, so that no task holds more than two blocks and no pair is written out:
   a task returns a spanning forest of the links it confirmed.

32 bands find a pair of similarity 0.75 with probability 0.999995. Sets of shingles are compared
by 64-bit hashes. Comparing a cluster takes work in proportion to the square of its number of
different texts, spread over many tasks.

Defined results: a text without words (or null) has an empty set and is linked with
nothing; with fewer than five words its whole sequence is its one shingle; rows without
an id can be linked, but an id from their class is kept before them; a class without any id is kept
whole. Rows that repeat an id count as one document. Other columns are carried through.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.llm.common import broadcast_if_small, mixed, stored, words_of
from frostline.llm.components import connected_components

WORDS = 5
SIMILAR_PERCENT = 75
REGISTERS = 128
ROWS_PER_BAND = 4
MANTISSA_BITS = 10
#: Chance that registers of different minima agree: equal leading zeros and mantissa.
CHANCE = 2.0**-MANTISSA_BITS / 3
#: Links of texts with a lower estimated similarity do not join clusters.
LOOSE = 0.4
BLOCK = 512
#: Clustered nodes (8 bytes each) that may be broadcast.
CLUSTERED_ROWS = 500_000

_ODD = mixed(np.arange(1, WORDS + 1, dtype=np.uint64)) | np.uint64(1)
_EMPTY = np.uint64(2**64 - 1)


def shingles(text: str | None) -> np.ndarray:
    """The set of a text's shingles as sorted 64-bit hashes."""
    words = words_of(text)
    if len(words) < WORDS:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))] if words else [], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(words) - WORDS + 1
    return np.unique(mixed(sum(hashes[k : k + n] * _ODD[k] for k in range(WORDS))))


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """The registers of each set, one row each; sets must not be empty."""
    lowest = np.full((len(sets), REGISTERS), _EMPTY)
    shingle = np.concatenate(sets)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    for turn in range(2 * REGISTERS):
        h = mixed(shingle + mixed(np.full(1, turn + 1, np.uint64)))
        register = (h & np.uint64(REGISTERS - 1)).astype(np.int64) if turn < REGISTERS else turn - REGISTERS
        # the turn stands in the top bits, so later turns only fill what is still empty
        np.minimum.at(lowest.reshape(-1), row * REGISTERS + register, np.uint64(turn << 56) | (h >> np.uint64(8)))
        open_rows = (lowest == _EMPTY).any(1)
        if not open_rows.any():
            break
        left = open_rows[row]
        shingle, row = shingle[left], row[left]
    fraction, length = np.frexp((lowest & np.uint64(2**56 - 1)).astype(np.float64))
    mantissa = (fraction * 2 ** (MANTISSA_BITS + 1)).astype(np.int64) & (2**MANTISSA_BITS - 1)
    turns = (lowest >> np.uint64(56)).astype(np.int64) * 40503
    return ((np.minimum(56 - length, 63) << MANTISSA_BITS | mantissa) ^ turns).astype(np.uint16)


def band_keys(registers: np.ndarray) -> np.ndarray:
    """A 64-bit key for each band of each sketch."""
    bands = np.ascontiguousarray(registers).view(np.uint64)
    return mixed(bands + mixed(np.arange(1, bands.shape[1] + 1, dtype=np.uint64))).view(np.int64)


def _sketched(texts: pd.Series) -> pd.DataFrame:
    out, chunk, size = [], [], 0

    def close() -> None:
        nonlocal size
        full = [s for s in chunk if len(s)]
        registers = iter(sketches(full)) if full else iter(())
        for s in chunk:
            if len(s):
                own = next(registers)
                node = np.uint64(xxhash.xxh3_64_intdigest(s.tobytes())).view(np.int64)
                out.append((int(node), len(s), band_keys(own[None])[0].tolist(), own.tobytes()))
            else:
                out.append((None, 0, [], None))
        chunk.clear()
        size = 0

    for text in texts:
        chunk.append(shingles(text))
        size += len(chunk[-1])
        if size > 1_000_000:
            close()
    close()
    frame = pd.DataFrame(out, columns=["node", "n_shingles", "bands", "registers"])
    return frame.astype({"node": "Int64"})


def _estimated(a: pd.Series, b: pd.Series) -> pd.Series:
    if not len(a):
        return pd.Series([], dtype=float)
    x, y = (np.frombuffer(b"".join(s), np.uint16).reshape(-1, REGISTERS) for s in (a, b))
    return pd.Series(((x == y).mean(1) - CHANCE) / (1 - CHANCE))


def _forest(nodes: np.ndarray, sets: list[np.ndarray], n_left: int) -> Iterator[tuple[int, int]]:
    """A spanning forest of the links among the first ``n_left`` sets and the rest, or among all if that is 0."""
    sizes = np.array([len(s) for s in sets])
    column = np.unique(np.concatenate(sets), return_inverse=True)[1]
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = np.bincount(column) > 1
    keep = shared[column]
    column, row = (np.cumsum(shared) - 1)[column[keep]], row[keep]
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    left, right = (slice(0, n_left), slice(n_left, None)) if n_left else (slice(None), slice(None))
    common = np.zeros((len(sets[left]), len(sets[right])), np.float32)
    width = 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, (start, start + width))
        has = np.zeros((len(sets), width), np.float32)
        has[row[a:b], column[a:b] - start] = 1
        common += has[left] @ has[right].T
    union = sizes[left][:, None] + sizes[right][None] - common
    root = list(range(len(sets)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for i, j in zip(*np.nonzero(100 * common >= SIMILAR_PERCENT * union)):
        a, b = find(int(i)), find(int(j) + n_left)
        if a != b:
            root[a] = b
            yield int(nodes[i]), int(nodes[j + n_left])


def _confirmed(rows: pd.DataFrame) -> pd.DataFrame:
    """The links within a task's clusters, or between two blocks of a large one."""
    found = []
    for _, group in rows.groupby("root", sort=False):
        group = group.sort_values("block", kind="stable")
        nodes, blocks = group["node"].to_numpy(), group["block"].to_numpy()
        n_left = int((blocks == blocks[0]).sum())
        sets = [shingles(t) for t in group["text"]]
        found += _forest(nodes, sets, n_left if n_left < len(nodes) else 0)
    return pd.DataFrame(found, columns=["u", "v"], dtype="int64")


def _links(texts: DataFrame) -> DataFrame:
    """Confirmed links of clustered texts (``node``, ``root``, ``text``)."""
    sizes = texts.groupBy("root").agg(F.count(F.lit(1)).alias("size"))
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    partner = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    n_bins = 1 + texts.count() // (4 * BLOCK)
    small = F.struct(F.lit(0).cast("long").alias("c"), F.pmod(F.xxhash64("root"), F.lit(n_bins)).cast("int").alias("i"), F.lit(-1).alias("j"))
    large = F.struct(F.col("root").alias("c"), F.least("block", "partner").alias("i"), F.greatest("block", "partner").alias("j"))
    dealt = (
        texts.join(sizes, "root")
        .withColumn("blocks", blocks)
        .withColumn("block", block)
        .withColumn("partner", partner)
        .select("node", "root", "block", "text", F.when(F.col("blocks") == 1, small).otherwise(large).alias("task"))
    )
    return dealt.groupBy("task").applyInPandas(_confirmed, "u bigint, v bigint")


def with_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``n_shingles``, ``component_id`` (the smallest id of the class) and ``kept``."""
    sketched = F.pandas_udf(_sketched, "node bigint, n_shingles bigint, bands array<bigint>, registers binary")
    estimated = F.pandas_udf(_estimated, "double")
    seen = stored(docs.withColumn("_s", sketched(F.col(text))).select("*", "_s.*").drop("_s"), "sketches")
    nodes = stored(
        seen.where("node IS NOT NULL").groupBy("node").agg(
            F.min(doc_id).alias("id"), F.first("bands").alias("bands"), F.first("registers").alias("registers")
        ),
        "sketched-sets",
    )
    banded = nodes.select("node", F.explode("bands").alias("band"))
    picked = banded.groupBy("band").agg(
        F.min(F.col("node").bitwiseXOR(F.col("band"))).bitwiseXOR(F.col("band")).alias("other"), F.count(F.lit(1)).alias("n")
    )
    near = banded.join(picked.where("n > 1"), "band").where("node != other").select("node", "other").distinct()
    sketch = nodes.select("node", "registers")
    near = (
        near.join(sketch, "node")
        .join(sketch.select(F.col("node").alias("other"), F.col("registers").alias("_r")), "other")
        .where(estimated("registers", "_r") >= LOOSE)
    )
    clusters = broadcast_if_small(connected_components(near.select("node", "other")), CLUSTERED_ROWS)
    texts = seen.select("node", F.col(text).alias("text")).join(clusters, "node")
    texts = texts.groupBy("node").agg(F.first("root").alias("root"), F.first("text").alias("text"))
    classes = connected_components(_links(stored(texts, "clustered-texts")))
    classes = nodes.select("node", "id").join(classes, "node", "left").withColumn("root", F.coalesce("root", "node"))
    lowest = classes.groupBy("root").agg(F.min("id").alias("component_id"))
    classes = classes.join(lowest, "root").select("node", "component_id")
    found = seen.drop("bands", "registers").join(classes, "node", "left")
    own = F.coalesce("component_id", F.col(doc_id))
    return found.withColumn("component_id", own).withColumn("kept", F.coalesce(F.col(doc_id) == own, own.isNull())).drop("node")


def document_classes(docs: DataFrame) -> DataFrame:
    """Per document: the size of its shingle set, its class, and whether it is the one to keep."""
    return with_classes(docs.select("doc_id", "text")).select("doc_id", "n_shingles", "component_id", "kept")
