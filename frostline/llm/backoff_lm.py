"""Language-model scores from a weighted back-off automaton.

The model is learnt from a whole corpus. Every word has a unigram probability, smoothed by one
count. Every word is also a state of an automaton: a state has an arc for each pair of words that begins
with its word, and a failure arc to the root that carries the back-off weight. Reading a text
from left to right, the automaton follows the arc of the next word, or fails to
the root and takes the word's unigram from there; log-probabilities add up on the way. The
probabilities after any state sum to one.

States and arcs grow with the corpus and are never gathered. The texts are stored once, as numbered words in
blocks. A block asks for the counts of its own words and pairs only: it sends their hashes in order, cut into ranges;
each range is summed over all blocks and answered in the same order. Words and pairs are told apart by 63 bits of hash.

Defined results: a null or empty text is one token, the end; without a training text every count is 0;
repeated rows count and are scored as often as they occur.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.llm.common import fold_of, stored, words_of

#: The token after a text's last word. No word is empty.
END = b""
#: A word seen c times is taken to have FOLLOWERS * c ** GROWTH kinds of followers, as vocabularies grow with texts.
FOLLOWERS, GROWTH = 4.0, 0.8
#: Characters of text from which on a block is closed.
BLOCK_CHARS = 12_000_000
#: Tokens of the corpus for each range of hashes; a task sums one range at a time.
RANGE_TOKENS = 2_000_000
#: Hashes of pairs have this bit, those of words don't.
PAIR = np.uint64(1 << 63)


@dataclass
class BackoffAutomaton:
    """States and arcs in arrays.

    An arc's key is its state, shifted by 32 bits, with the state that it leads to; keys are sorted, and
    ``arc`` has their log10 probabilities. ``failure`` has the log10 weight of each state's failure arc, and 0
    for the root, which stands last.
    """

    keys: np.ndarray
    arc: np.ndarray
    failure: np.ndarray

    def steps(self, states: np.ndarray, starts: np.ndarray, unigram: np.ndarray) -> np.ndarray:
        """The log10 probability of every token of some texts, read one after the other.

        ``states`` has each token's own state or -1, ``starts`` the first token of each text and
        ``unigram`` each token's log10 probability at the root. The state before a token is that of the token
        before it, or the root, so all steps can be looked up at once.
        """
        before = np.append(-1, states[:-1])
        before[starts] = -1
        failed = self.failure[before] + unigram
        if not len(self.keys):
            return failed
        wanted = np.where((before >= 0) & (states >= 0), before << 32 | states, -1)
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.arc[at], failed)


def automaton_of(unigram: np.ndarray, followed: np.ndarray, keys: np.ndarray, n: np.ndarray) -> BackoffAutomaton:
    """The automaton of some words, with the arcs ``keys`` (sorted) that were seen ``n`` times.

    ``followed`` has how often each word was followed by any word. The more kinds of followers a word is taken to have,
    the more of its probability goes to the failure arc; the arcs share the rest by their counts. No weight
    depends on arcs that are left out, so a part of the automaton scores like the whole.
    """
    keys, n = keys[n > 0], n[n > 0]
    first, second = keys >> 32, keys & 0xFFFFFFFF
    kinds = FOLLOWERS * np.maximum(followed, 1) ** GROWTH
    fails = np.where(followed > 0, kinds / (kinds + followed), 1.0)
    arc = (1 - fails[first]) * n / followed[first] + fails[first] * unigram[second]
    return BackoffAutomaton(keys, np.log10(arc), np.append(np.log10(fails), 0.0))


def build_automaton(words: dict[bytes, int], pairs: dict[tuple[bytes, bytes], int], n: int, v: int) -> BackoffAutomaton:
    """The whole automaton of a small corpus with ``n`` tokens of ``v`` kinds, from its counts."""
    number = {w: i for i, w in enumerate(words)}
    unigram = (np.array([*words.values()], np.float64) + 1) / (n + v + 1)
    keys = np.array([number[a] << 32 | number[b] for a, b in pairs], np.int64)
    times = np.array([*pairs.values()], np.float64)
    order = np.argsort(keys)
    return automaton_of(unigram, np.bincount(keys >> 32, times, len(words)), keys[order], times[order])


def _packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers as bytes, all first bytes before all second ones: small numbers compress to little."""
    return np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes, kind: type = np.int64) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(kind).ravel()


def _packed_hashes(hashes: np.ndarray) -> bytes:
    """Sorted hashes, as the steps between them."""
    return _packed(np.diff(hashes, prepend=np.uint64(0)))


def _unpacked_hashes(data: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(data, np.uint64), dtype=np.uint64)


@dataclass
class Block:
    """Texts as numbered words: sorted hashes of the distinct ``words``, all ``tokens`` as places among them."""

    words: np.ndarray
    tokens: np.ndarray
    sizes: np.ndarray
    learn: np.ndarray

    @classmethod
    def read(cls, row: dict) -> Block:
        tokens = np.frombuffer(row["tokens"], np.int32).astype(np.int64)
        return cls(_unpacked_hashes(row["words"]), tokens, np.array(row["sizes"], np.int64), np.array(row["learn"], bool))

    @property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.sizes) - self.sizes

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The distinct pairs of neighbours as arc keys, their counts in training texts, their hashes, and the order of these."""
        follows = np.ones(len(self.tokens), bool)
        follows[self.starts] = False
        second = np.flatnonzero(follows)
        keys, which = np.unique(self.tokens[second - 1] << 32 | self.tokens[second], return_inverse=True)
        n = np.bincount(which, np.repeat(self.learn, self.sizes)[second], len(keys)).astype(np.int64)
        # the hashes of words are random already; an odd factor tells a pair from its reverse
        hashes = (self.words[keys >> 32] * np.uint64(0x9E3779B97F4A7C15) + self.words[keys & 0xFFFFFFFF]) | PAIR
        return keys, n, hashes, np.argsort(hashes, kind="stable")


def _number_words(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """A task's documents in blocks."""

    def block() -> pa.RecordBatch:
        hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) >> 1 for w in place), np.uint64, len(place))
        order = np.argsort(hashes)
        rank = np.empty(len(order), np.int32)
        rank[order] = np.arange(len(order), dtype=np.int32)
        values = (ids, learn, sizes, len(tokens), rank[np.frombuffer(tokens, np.int32)].tobytes(), _packed_hashes(hashes[order]))
        return pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(values, schema)], schema=schema)

    def emptied() -> tuple:
        place: defaultdict[bytes, int] = defaultdict()
        place.default_factory = place.__len__
        return place, array("i"), [], [], [], 0

    place, tokens, ids, learn, sizes, chars = emptied()
    for batch in batches:
        for doc_id, text, learns in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "learn"))):
            before = len(tokens)
            tokens.extend(map(place.__getitem__, words_of(text)))
            tokens.append(place[END])
            ids.append(doc_id)
            learn.append(learns)
            sizes.append(len(tokens) - before)
            chars += len(text or "")
            if chars >= BLOCK_CHARS:
                yield block()
                place, tokens, ids, learn, sizes, chars = emptied()
    if ids:
        yield block()


def _ask(batches: Iterator[pa.RecordBatch], ranges: int) -> Iterator[pa.RecordBatch]:
    """The hashes of each block's words and pairs with their counts in its training texts, by range."""
    width = np.uint64(((1 << 64) - 1) // ranges)
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            block = Block.read(row)
            _, n, hashes, order = block.pairs()
            hashes = np.append(block.words, hashes[order])
            seen = np.bincount(block.tokens, np.repeat(block.learn, block.sizes), len(block.words)).astype(np.int64)
            n = np.append(seen, n[order])
            part = (hashes // width).astype(np.int64)
            cuts = np.append(0, np.flatnonzero(np.diff(part)) + 1)
            asked = [
                (row["block"], int(part[a]), _packed_hashes(hashes[a:b]), _packed(n[a:b])) for a, b in zip(cuts, np.append(cuts[1:], len(part)))
            ]
            types = (pa.int64(), pa.int64(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*asked), types)], names=["block", "part", "hashes", "n"])


def _answer(asked: pa.Table) -> pa.Table:
    """One range's counts over all blocks, for each block in the order in which it asked; the first row has the number of known words."""
    hashes = [_unpacked_hashes(h) for h in asked["hashes"].to_pylist()]
    ends = np.cumsum([len(h) for h in hashes])
    distinct, which = np.unique(np.concatenate(hashes), return_inverse=True)
    n = np.zeros(len(distinct), np.int64)
    for places, seen in zip(np.split(which, ends[:-1]), asked["n"].to_pylist()):
        np.add.at(n, places, _unpacked(seen))
    totals = [_packed(n[w]) for w in np.split(which, ends[:-1])]
    known = np.zeros(len(totals), np.int64)
    known[0] = np.count_nonzero(n[distinct < PAIR])
    return pa.Table.from_arrays([asked["block"], asked["part"], pa.array(totals, pa.binary()), pa.array(known)], names=["block", "part", "n", "known"])


def score_texts(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text``, ``learn``) with their scores; the model is learnt where ``learn`` is true."""
    docs = docs.select("doc_id", "text", F.coalesce("learn", F.lit(False)).alias("learn"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    fields = f"doc_ids array<{kind}>, learn array<boolean>, sizes array<int>, n_tokens bigint, tokens binary, words binary"
    arrow_id = docs.select("doc_id").limit(0).toArrow().schema.field("doc_id").type
    types = (pa.list_(arrow_id), pa.list_(pa.bool_()), pa.list_(pa.int32()), pa.int64(), pa.binary(), pa.binary())
    schema = pa.schema(list(zip(("doc_ids", "learn", "sizes", "n_tokens", "tokens", "words"), types)))
    blocks = docs.mapInArrow(lambda batches: _number_words(batches, schema), fields)
    blocks = stored(blocks.withColumn("block", F.monotonically_increasing_id()), "blocks")

    learnt = F.aggregate(F.arrays_zip("learn", "sizes"), F.lit(0).cast("bigint"), lambda n, d: n + F.when(d["learn"], d["sizes"]).otherwise(0))
    tokens, n = blocks.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in (F.col("n_tokens"), learnt))).first()
    ranges = 1 + tokens // RANGE_TOKENS
    asked = blocks.drop("doc_ids").mapInArrow(lambda batches: _ask(batches, ranges), "block bigint, part bigint, hashes binary, n binary")
    counts = stored(asked.groupBy("part").applyInArrow(_answer, "block bigint, part bigint, n binary, known bigint"), "counts")
    v = counts.agg(F.coalesce(F.sum("known"), F.lit(0))).first()[0]

    def score(texts: pa.Table, counts: pa.Table) -> pa.Table:
        row = texts.to_pylist()[0]
        block = Block.read(row)
        totals = np.concatenate([_unpacked(x) for x in counts.sort_by("part")["n"].to_pylist()])
        count = totals[: len(block.words)]
        keys, times, _, order = block.pairs()
        times[order] = totals[len(block.words) :]
        share = (count + 1) / (n + v + 1)
        unigram = np.log10(share)[block.tokens]
        # every word of a training text is followed by a word or the end
        steps = automaton_of(share, count, keys, times).steps(block.tokens, block.starts, unigram)
        sums = [np.add.reduceat(x, block.starts) for x in ((count[block.tokens] > 0).astype(np.int64), unigram, steps)]
        columns = (block.learn, block.sizes, sums[0], np.full(len(block.sizes), n, np.int64), *sums[1:])
        return pa.Table.from_arrays(
            [pa.array(row["doc_ids"], arrow_id), *map(pa.array, columns)],
            names=["doc_id", "learn", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
        )

    return (
        blocks.groupBy("block")
        .cogroup(counts.groupBy("block"))
        .applyInArrow(
            score,
            f"doc_id {kind}, learn boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double",
        )
    )


def document_scores(docs: DataFrame, folds: int = 7, held_out: int = 2) -> DataFrame:
    """Scores of every document by a model of all folds but one."""
    rows = docs.select("doc_id", "text", (fold_of(F.col("doc_id"), folds) != held_out).alias("learn"))
    scored = score_texts(rows).withColumn("held_out", ~F.col("learn"))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
