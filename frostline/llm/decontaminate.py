"""Benchmark decontamination by latent semantic retrieval.

1. Documents are cut into passages of ``PASSAGE`` words. Passages are TF-IDF vectors over the words that tell
   benchmark items apart: the rarer half of each item's words, by the documents' own frequencies.
2. A randomised SVD finds the latent space of these vectors: each task multiplies its
   passages with a random matrix, the products are summed across tasks, and the singular
   vectors follow from the sum (Nystroem's method).
3. Overlapping windows are compared with the benchmark items by cosine in that space. Items longer than a window
   are also compared passage by passage, since a window holds too little of them to be like the whole. Words that are
   rare among the passages hardly show there, so random directions of the remaining space are added to it.
4. For each candidate, the longest common subsequence of the item and the text around the window
   tells how much of the item is there, in order; reworded passages keep most of it. The
   item's last words, where its answer stands, must be there too.

Items of fewer than ``MIN_WORDS`` words are too short to be told from chance once they are reworded. They are searched word for word.

The benchmark is the query set: it is taken in blocks of about ``QUERIES`` items and passages, or ``COPIES`` short items, each a
pass over all documents.

Defined results: null and empty texts or items match nothing, nor do items of fewer than ``MIN_COPIED`` words,
which are everyday phrases; repeated documents and repeated items each get their own
rows. Letter case, punctuation and white space do not matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.llm.common import stored

HALF = 16
PASSAGE = 2 * HALF
RANK = 64
#: Random directions for what the latent space leaves out.
REST = 96
QUERIES = 15_000
#: Short items that are searched in one pass.
COPIES = 200_000
MIN_WORDS = 8
MIN_COPIED = 4
MIN_COSINE = 0.5
MIN_COVERAGE = 0.7
ANSWER_WORDS = 5
MIN_ANSWER = 0.6
#: Words that are handled at once, which bounds a task's memory.
CHUNK = 200_000
#: Windows that are compared at once.
WINDOWS = 4_000

#: Bytes without ASCII punctuation and letter case. 32 also lies between the UTF-8 bytes of accented capitals and their small letters.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 or 128 <= c <= 158 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def plain_words(text: str | None) -> list[bytes]:
    """Words as bytes, without regard to letter case and ASCII punctuation."""
    return text.encode("utf-8", "replace").translate(_PLAIN).split() if text else []


def coded_texts(docs: DataFrame, terms) -> DataFrame:
    """``doc_id`` and ``codes``: each word of the text as the number of its term, or -1 (four bytes each)."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = terms.value.get
        for batch in batches:
            codes = [np.array([known(w, -1) for w in plain_words(t.as_py())], np.int32).tobytes() for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(codes, pa.binary())], names=["doc_id", "codes"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return stored(docs.select("doc_id", "text").mapInArrow(code, f"doc_id {kind}, codes binary"), "coded-texts")


class _Passages:
    """The benchmark's words in some documents, with the half passage that each lies in."""

    def __init__(self, codes: list[bytes], telling: np.ndarray | None = None):
        self.words = [np.frombuffer(c, np.int32) for c in codes]
        sizes = np.array([len(w) for w in self.words], np.int64)
        halves = -(-sizes // HALF)
        self.first = np.cumsum(halves) - halves
        self.n = int(halves.sum())
        self.doc = np.repeat(np.arange(len(codes)), halves)
        ids = np.frombuffer(b"".join(codes), np.int32)
        used = np.flatnonzero(ids >= 0 if telling is None else np.append(telling, False)[ids])
        doc = np.repeat(np.arange(len(codes)), sizes)[used]
        self.ids, self.half = ids[used], self.first[doc] + (used - (np.cumsum(sizes) - sizes)[doc]) // HALF


def _chunks(
    batches: Iterator[pa.RecordBatch], telling: np.ndarray | None = None
) -> Iterator[tuple[pa.RecordBatch, range, _Passages]]:
    """Coded texts in chunks of about ``CHUNK`` words, with their batch and rows. ``telling`` marks the terms to use."""
    for batch in batches:
        codes, start, size = batch["codes"].to_pylist(), 0, 0
        for i, code in enumerate(codes):
            size += len(code) // 4
            if size > CHUNK or i == len(codes) - 1:
                yield batch, range(start, i + 1), _Passages(codes[start : i + 1], telling)
                start, size = i + 1, 0


def _sums(rows: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    """Rows summed by their ascending places ``at``."""
    out = np.zeros((n, rows.shape[1]), np.float32)
    if len(at):
        first = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
        out[at[first]] = np.add.reduceat(rows, first, axis=0)
    return out


def _inverse_frequencies(coded: DataFrame, size: int) -> np.ndarray:
    """The inverse document frequency of each term over all half passages."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 1, np.int64)
        for _, _, passages in _chunks(batches):
            distinct = np.unique(passages.half * size + passages.ids)
            total[:-1] += np.bincount(distinct % size, minlength=size)
            total[-1] += passages.n
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["term", "n"])

    found = coded.select("codes").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(size + 1)
    counts[found["term"].to_numpy()] = found["n"].to_numpy()
    return np.log((counts[-1] + 2) / (counts[:-1] + 1)).astype(np.float32)


def latent_space(coded: DataFrame, weights: np.ndarray, rank: int = RANK, seed: int = 7) -> np.ndarray:
    """The leading right singular vectors of the passages' TF-IDF matrix and random directions of the rest, one row per term."""
    size, rank = len(weights), min(rank, len(weights))
    random = np.random.default_rng(seed).standard_normal((size, rank)).astype(np.float32)
    shared = coded.sparkSession.sparkContext.broadcast((weights, random))

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, omega = shared.value
        total = np.zeros((size, rank), np.float32)
        for _, _, p in _chunks(batches, weight > 0):
            w = weight[p.ids][:, None]
            products = _sums(w * omega[p.ids], p.half, p.n)
            norms = np.maximum(np.bincount(p.half, w[:, 0] ** 2, p.n), 1e-6).astype(np.float32)[:, None]
            order = np.argsort(p.ids, kind="stable")
            total += _sums((w * (products / norms)[p.half])[order], p.ids[order], size)
        seen = np.flatnonzero(total.any(1))
        values = pa.array(total[seen].astype(np.float64).ravel())
        rows = pa.ListArray.from_arrays(pa.array(np.arange(len(seen) + 1) * rank, pa.int32()), values)
        yield pa.RecordBatch.from_arrays([pa.array(seen), rows], names=["term", "row"])

    rows = coded.select("codes").mapInArrow(multiply, "term bigint, row array<double>")
    summed = rows.groupBy("term").agg(F.array(*(F.sum(F.col("row")[k]) for k in range(rank))).alias("row")).toArrow()
    y = np.zeros((size, rank))
    if len(summed):
        y[summed["term"].to_numpy()] = np.array(summed["row"].to_pylist())
    shift = 1e-6 * max(np.linalg.norm(y), 1e-6)
    y += shift * random
    core = random.T @ y
    values, vectors = np.linalg.eigh((core + core.T) / 2)
    half = vectors / np.sqrt(np.maximum(values, 1e-9 * max(values.max(), 1e-9)))
    leading = np.linalg.svd(y @ half, full_matrices=False)[0]
    rest = np.random.default_rng(seed + 1).standard_normal((size, REST)) / np.sqrt(REST)
    return np.hstack([leading, rest - leading @ (leading.T @ rest)]).astype(np.float32)


def common_subsequence(item: list[int], text: list[int]) -> int:
    """The length of the longest common subsequence, one bit per word of the item."""
    places: dict[int, int] = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    every = (1 << len(item)) - 1
    row = every
    for word in text:
        match = row & places.get(word, 0)
        if match:
            row = (row + match | row - match) & every
    return len(item) - row.bit_count()


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def item_parts(item: list) -> list[list]:
    """What an item is searched by: the whole and, if it is longer than a window, its passages."""
    if len(item) <= PASSAGE:
        return [item]
    return [item, *(item[i : i + PASSAGE] for i in (*range(0, len(item) - PASSAGE, PASSAGE), len(item) - PASSAGE))]


def _search(docs: DataFrame, items: list[tuple[int, list[bytes]]]) -> DataFrame:
    """The leaks of one block of items."""
    context = docs.sparkSession.sparkContext
    terms = {w: i for i, w in enumerate(sorted({w for _, words in items for w in words}))}
    texts = coded_texts(docs, context.broadcast(terms))
    weights = _inverse_frequencies(texts, len(terms))
    coded = [(item_id, [terms[w] for w in words]) for item_id, words in items]
    telling = np.zeros(len(terms), bool)
    for _, ids in coded:
        distinct = np.unique(ids)
        telling[distinct[np.argsort(-weights[distinct], kind="stable")][: (len(distinct) + 1) // 2]] = True
    weights = np.where(telling, np.maximum(weights, 1e-3), 0).astype(np.float32)
    space = latent_space(texts, weights) * weights[:, None]
    parts = [(k, part) for k, (_, ids) in enumerate(coded) for part in item_parts(ids)]
    wanted = _unit(np.stack([space[part].sum(0) for _, part in parts]))
    shared = context.broadcast((space, wanted, np.array([k for k, _ in parts]), coded, telling))

    def leaks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        space, wanted, owner, coded, telling = shared.value
        for batch, rows, p in _chunks(batches, telling):
            halves = _sums(space[p.ids], p.half, p.n)
            same = np.append(p.doc[1:] == p.doc[:-1], False) if p.n else np.empty(0, bool)
            windows = halves.copy()
            windows[:-1][same[:-1]] += halves[1:][same[:-1]]
            found: dict[tuple[int, int], float] = {}
            filled = np.flatnonzero(windows.any(1))
            alike = set()
            for start in range(0, len(filled), WINDOWS):
                some = filled[start : start + WINDOWS]
                window, part = np.nonzero(_unit(windows[some]) @ wanted.T >= MIN_COSINE)
                alike.update(zip(some[window].tolist(), owner[part].tolist()))
            for at, k in sorted(alike):
                item = coded[k][1]
                doc = int(p.doc[at])
                start = (at - p.first[doc]) * HALF
                text = p.words[doc][max(0, start - len(item)) : start + PASSAGE + len(item)].tolist()
                coverage = common_subsequence(item, text) / len(item)
                answer = item[-ANSWER_WORDS:]
                if coverage >= MIN_COVERAGE and common_subsequence(answer, text) >= MIN_ANSWER * len(answer):
                    found[doc, k] = max(found.get((doc, k), 0.0), coverage)
            place = pa.array([rows[doc] for doc, _ in found], pa.int64())
            ids = pa.array([coded[k][0] for _, k in found], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(place), ids, pa.array(list(found.values()), pa.float64())],
                names=["doc_id", "item_id", "coverage"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(leaks, f"doc_id {kind}, item_id bigint, coverage double")


def _search_copies(docs: DataFrame, items: list[tuple[int, list[bytes]]]) -> DataFrame:
    """The leaks of one block of short items: documents that hold an item's words in a row."""
    ids: dict[tuple[bytes, ...], list[int]] = {}
    sizes: dict[bytes, set[int]] = {}
    for item_id, words in items:
        ids.setdefault(tuple(words), []).append(item_id)
        sizes.setdefault(words[0], set()).add(len(words))
    shared = docs.sparkSession.sparkContext.broadcast((ids, sizes))

    def copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, sizes = shared.value
        for batch in batches:
            place, item = [], []
            for row, text in enumerate(batch["text"]):
                words = plain_words(text.as_py())
                runs = (tuple(words[i : i + n]) for i, w in enumerate(words) if w in sizes for n in sizes[w])
                for run in {run for run in runs if run in ids}:
                    item += ids[run]
                    place += [row] * len(ids[run])
            columns = [batch["doc_id"].take(pa.array(place, pa.int64())), pa.array(item, pa.int64()), pa.array([1.0] * len(item), pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "item_id", "coverage"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(copies, f"doc_id {kind}, item_id bigint, coverage double")


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of documents and the benchmark items found in them, with the share of the item that is there."""
    docs = docs.select("doc_id", "text")
    blocks, block, short, queries = [], [], [], 0
    for row in benchmark.select(F.col("item_id").cast("long"), "text").toLocalIterator():
        words = plain_words(row.text)
        if len(words) >= MIN_WORDS:
            block.append((row.item_id, words))
            queries += len(item_parts(words))
        elif len(words) >= MIN_COPIED:
            short.append((row.item_id, words))
        if queries >= QUERIES:
            blocks.append(_search(docs, block))
            block, queries = [], 0
        if len(short) >= COPIES:
            blocks.append(_search_copies(docs, short))
            short = []
    if block:
        blocks.append(_search(docs, block))
    if short:
        blocks.append(_search_copies(docs, short))
    none = docs.select("doc_id", F.lit(None).cast("long").alias("item_id"), F.lit(None).cast("double").alias("coverage")).limit(0)
    return reduce(DataFrame.unionByName, blocks) if blocks else none


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those in which a benchmark item was found."""
    # ids can be missing, so a row is known by its id and text; the key itself is never null
    key = F.md5(F.concat_ws("\n", F.col("doc_id").cast("string"), "text"))
    leaked = find_leaks(docs.select(key.alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias("_row")).distinct()
    return docs.withColumn("_row", key).join(leaked, "_row", "left_anti").drop("_row")
