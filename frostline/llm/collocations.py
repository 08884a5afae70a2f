"""Phrases whose words occur together more often than by chance, per language.

Phrases grow by one word at a time, in stripes: each prefix keys a counter of the words that follow it. Every task
counts its own stripes, and equal entries of all tasks are added up. A stripe's entries are the prefix's
extensions; the counts of longer phrases are looked up by the parts that they are cut into, and the largest
extension tells whether a phrase only ever occurs inside a longer one.

A phrase can't occur more often than a part of it, so each pass counts only phrases whose prefix and suffix
were frequent in the pass before. Pairs of frequent words are still many, and most of them rare, so they are first
counted by a hash alone, and spelt out only if that count is high. Tasks know frequent phrases by a filter of hashes, whose
size is bounded: if it lets too many through, there is more to count, but nothing is missed, and all counts are exact.

Defined results: a missing language is ``und``; missing and empty texts have no words; repeated rows count as often
as they occur; other columns are ignored. An empty table gives an empty result.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from frostline.llm.common import mixed, stored

#: Occurrences that make a phrase a candidate.
MIN_COUNT = 100
#: Words in the longest phrases.
LONGEST = 5
#: Percentage of its occurrences inside a longer candidate at which a phrase is dropped.
SUBSUMED = 100
#: Phrases kept for each language.
TOP = 2000
#: Bits of the filter of frequent phrases: 2 to this power at most.
FILTER_BITS = 28
#: Bytes of text that a task takes apart at once.
CHUNK_BYTES = 8_000_000

#: Stands between pieces; no UTF-8 text has this byte.
_BREAK = b"\xff"
_MARKS = b".,;:!?\n\x0b\x0c\r"
_TABLE = bytes.maketrans(string.ascii_uppercase.encode() + _MARKS, string.ascii_lowercase.encode() + _BREAK * len(_MARKS))
_STEP = np.uint64(0x9E3779B97F4A7C15)


def word_hash(word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word)


def _longer(prefix: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The hashes of phrases with one more word."""
    return mixed(prefix * _STEP + word)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """(language, texts joined by a break), some megabytes at a time."""
    held: dict[str, list[bytes]] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            text = text.encode("utf-8", "replace")
            held.setdefault(lang, []).append(text)
            size += len(text)
            if size >= CHUNK_BYTES:
                yield from ((k, _BREAK.join(v)) for k, v in held.items())
                held, size = {}, 0
    yield from ((k, _BREAK.join(v)) for k, v in held.items())


class _Words(dict):
    """Numbers the words that are looked up in it; 0 is the break."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _numbered(text: bytes) -> tuple[list[bytes], np.ndarray]:
    """The distinct words of a text and the number of every word; number 0 separates pieces."""
    words = _Words({_BREAK: 0})
    split = text.translate(_TABLE).replace(_BREAK, b" \xff ").split()
    ids = np.fromiter(map(words.__getitem__, split), np.int64, len(split))
    return list(words), ids


def _windows(words: list[bytes], ids: np.ndarray, size: int, known: int, frequent: Callable[[np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Where phrases of ``size`` words begin whose parts of ``known`` words are all frequent, and the hashes of all such parts."""
    hashes = np.array([word_hash(w) for w in words], np.uint64)
    part, whole = hashes[ids], ids > 0
    for k in range(1, known):
        part = _longer(part[:-1], hashes[ids[k:]])
        whole = whole[:-1] & (ids[k:] > 0)
    whole[whole] = frequent(part[whole])
    for _ in range(size - known):
        whole = whole[:-1] & whole[1:]
    return np.flatnonzero(whole), hashes


def pair_hashes(text: bytes, frequent: Callable[[np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of pairs of frequent words, and how often each occurs."""
    words, ids = _numbered(text)
    at, hashes = _windows(words, ids, 2, 1, frequent)
    return np.unique(_longer(hashes[ids[at]], hashes[ids[at + 1]]), return_counts=True)


def stripes(text: bytes, size: int, known: int, frequent: Callable[[np.ndarray], np.ndarray]) -> tuple[list[str], list[int], list[str], np.ndarray]:
    """The stripes of phrases of ``size`` words: prefixes, where each one's entries end, next words and counts.

    ``frequent`` tells for hashes of phrases of ``known`` words which are frequent; all such parts of a phrase have to be.
    """
    words, ids = _numbered(text)
    spelt = [w.decode("utf-8", "replace") for w in words]
    if size == 1:
        counts = np.bincount(ids, minlength=len(words))[1:]
        return [""], [len(counts)], spelt[1:], counts
    at, _ = _windows(words, ids, size, known, frequent)
    # prefixes are numbered word by word, so equal numbers mean equal words
    _, first, prefix = np.unique(ids[at], return_index=True, return_inverse=True)
    for k in range(1, size - 1):
        _, first, prefix = np.unique(prefix * len(words) + ids[at + k], return_index=True, return_inverse=True)
    entries, counts = np.unique(prefix * len(words) + ids[at + size - 1], return_counts=True)
    prefix, following = entries // len(words), entries % len(words)
    ends = np.append(np.flatnonzero(np.diff(prefix)) + 1, len(prefix)) if len(prefix) else np.empty(0, np.int64)
    begin = at[first[prefix[ends - 1]]].tolist()
    names = [" ".join(spelt[w] for w in ids[i : i + size - 1]) for i in begin]
    return names, ends.tolist(), [spelt[w] for w in following.tolist()], counts


def _keys(hashes: np.ndarray, lang: str) -> np.ndarray:
    """What phrases of a language are known by."""
    return _longer(hashes, np.uint64(word_hash(lang.encode())))


def _keys_of(phrases: DataFrame) -> DataFrame:
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.empty(len(batch), np.uint64)
            for i, (lang, phrase) in enumerate(zip(batch["lang"].to_pylist(), batch["phrase"].to_pylist())):
                first, *rest = (np.array([word_hash(w.encode())], np.uint64) for w in phrase.split(" "))
                found[i] = _keys(reduce(_longer, rest, first), lang)[0]
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], names=["key"])

    return phrases.select("lang", "phrase").mapInArrow(task, "key bigint")


def _filter_of(keys: DataFrame) -> Callable[[str], Callable[[np.ndarray], np.ndarray]]:
    """A test for hashes of a language's phrases: true for those with ``keys``, and perhaps for others."""
    keys = stored(keys, "phrase-keys")
    bits = min(FILTER_BITS, max(10, (16 * keys.count()).bit_length()))
    place = keys.select(F.shiftrightunsigned("key", 64 - bits).alias("place"))
    byte = F.bit_or(F.expr("shiftleft(1, CAST(place % 8 AS INT))")).alias("byte")
    rows = place.groupBy(F.expr("place DIV 8").alias("at")).agg(byte).toPandas()
    marked = np.zeros(1 << bits - 3, np.uint8)
    marked[rows["at"].to_numpy(np.int64)] = rows["byte"].to_numpy(np.uint8)
    shared = keys.sparkSession.sparkContext.broadcast(marked)

    def test(lang: str) -> Callable[[np.ndarray], np.ndarray]:
        def frequent(hashes: np.ndarray) -> np.ndarray:
            place = _keys(hashes, lang) >> np.uint64(64 - bits)
            return (shared.value[place >> np.uint64(3)] >> (place % np.uint64(8)).astype(np.uint8)) & 1 > 0

        return frequent

    return test


def frequent_pair_keys(texts: DataFrame, words: DataFrame) -> DataFrame:
    """Keys of the pairs of ``words`` that may be frequent in ``texts``: one column, ``key``."""
    test = _filter_of(_keys_of(words))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, text in _chunks(batches):
            pairs, counts = pair_hashes(text, test(lang))
            yield pa.RecordBatch.from_arrays([pa.array(_keys(pairs, lang).view(np.int64)), pa.array(counts)], names=["key", "n"])

    counted = texts.mapInArrow(task, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))
    return counted.where(F.col("n") >= MIN_COUNT).select("key")


def count_phrases(texts: DataFrame, sizes: tuple[int, ...], known: int = 0, keys: DataFrame | None = None) -> DataFrame:
    """How often phrases of ``sizes`` words occur in ``texts`` (``lang``, ``text``): lang, size, prefix, word, n.

    Of phrases of two words or more, only those are counted for sure whose parts of ``known`` words all have ``keys``.
    """
    test = _filter_of(keys) if keys else lambda lang: None

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, text in _chunks(batches):
            for size in sizes:
                prefixes, ends, words, counts = stripes(text, size, known, test(lang))
                offsets = pa.array([0, *ends], pa.int32())
                lists = (pa.ListArray.from_arrays(offsets, pa.array(x, kind)) for x, kind in ((words, pa.string()), (counts, pa.int64())))
                columns = [pa.array([lang] * len(prefixes), pa.string()), pa.array([size] * len(prefixes), pa.int32()), pa.array(prefixes, pa.string()), *lists]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "size", "prefix", "words", "counts"])

    striped = texts.mapInArrow(task, "lang string, size int, prefix string, words array<string>, counts array<bigint>")
    entries = striped.select("lang", "size", "prefix", F.inline(F.arrays_zip(F.col("words").alias("word"), F.col("counts").alias("n"))))
    return entries.groupBy("lang", "size", "prefix", "word").agg(F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All phrases with ``MIN_COUNT`` occurrences (lang, size, phrase, prefix, a), and the words of each language (lang, n)."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text IS NOT NULL")
    words = stored(count_phrases(texts, (1,)), "words")
    phrase = F.concat_ws(" ", F.when(F.col("size") > 1, F.col("prefix")), "word").alias("phrase")
    frequent = lambda counted: counted.where(F.col("n") >= MIN_COUNT).select("lang", "size", phrase, "prefix", F.col("n").alias("a"))
    levels = [frequent(words)]
    keys, known = frequent_pair_keys(texts, levels[0]), 2
    for sizes in ((2, 3), *((size,) for size in range(4, LONGEST + 1))):
        levels.append(stored(frequent(count_phrases(texts, sizes, known, keys)), f"phrases-{sizes[-1]}"))
        known = sizes[-1]
        keys = _keys_of(levels[-1].where(F.col("size") == known))
    return reduce(DataFrame.unionByName, levels), words.groupBy("lang").agg(F.sum("n").alias("n"))


def score_phrases(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """Phrases of two words or more with the score of their weakest cut: lang, phrase, a, l, r, n, score.

    Cut into a first part that occurs l times and a rest that occurs r times, a phrase scores
    1000 * a * n / (l * r), rounded down. Phrases that a longer one subsumes are left out.
    """
    longer = phrases.where("size > 1")
    count = lambda part, name: phrases.select("lang", F.col("phrase").alias(part), F.col("a").alias(name))
    cuts = longer.select("lang", "phrase", "a", F.explode(F.expr("sequence(1, size - 1)")).alias("k")).selectExpr(
        "*", "substring_index(phrase, ' ', k) AS first", "substring(phrase, length(substring_index(phrase, ' ', k)) + 2) AS rest"
    )
    cuts = cuts.join(count("first", "l"), ["lang", "first"]).join(count("rest", "r"), ["lang", "rest"]).join(totals, "lang")
    score = F.expr("(CAST(1000 AS DECIMAL(4, 0)) * CAST(a AS DECIMAL(17, 0)) * CAST(n AS DECIMAL(17, 0))) DIV (CAST(l AS DECIMAL(19, 0)) * CAST(r AS DECIMAL(19, 0)))")
    weakest = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    # whatever holds a phrase also holds it with one more word before or after
    parts = F.array("prefix", F.expr("substring(phrase, length(substring_index(phrase, ' ', 1)) + 2)"))
    around = longer.select("lang", F.explode(parts).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    kept = weakest.join(around, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("around") < SUBSUMED * F.col("a"), F.lit(True)))
    return kept.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def top_phrases(docs: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score."""
    scored = score_phrases(*frequent_phrases(docs)).withColumn("share", F.abs(F.hash("phrase") % 64))
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # the best of each share first, so that no task ranks all phrases of a language
    for groups in (["lang", "share"], ["lang"]):
        rank = F.row_number().over(Window.partitionBy(*groups).orderBy(*order)).cast("bigint")
        scored = scored.withColumn("rank", rank).where(F.col("rank") <= top)
    return scored.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
