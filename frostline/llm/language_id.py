"""Language identification with interpolated Kneser-Ney character models.

Each language gets a model of four-letter sequences. Texts are reduced to
symbols: a letter without regard to case, or one gap for any run of other
characters. A sequence of four symbols of six bits is its own 24-bit hash; the
models store such hashes in sorted arrays beside their probabilities and back-off
weights. A text is given to the language with the lowest cross-entropy per symbol.

The models are trained on a bounded sample of labelled texts, ``docs_per_language`` of
each language, chosen by hash. A fifth of the sample is set aside to calibrate: it
fixes the sharpness of the score and, per language, the cross-entropy beyond
which a text is ``rejected`` as being like none of the languages.

Defined results: a null text or one without a letter is ``und`` with score 0; so
is every text if there is nothing to learn from. Equal texts get equal results. Other
columns are carried through.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from frostline.llm.common import fold_of

ORDER = 4
BITS = 6
DOCS_PER_LANGUAGE = 200
UNKNOWN = "und"
#: Symbols that are scored at once, which bounds a task's memory.
CHUNK = 2_000_000


@cache
def _symbols() -> np.ndarray:
    """For each code point its symbol: 0 for a gap, 1-26 for a-z, 27-63 for other letters."""
    table = np.zeros(0x110000, np.uint8)
    for point in range(0x110000):
        letter = chr(point)
        if letter.isalpha():
            low = ord(letter.lower()[0])
            table[point] = low - 96 if 97 <= low <= 122 else 27 + low % 37
    return table


def encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of all texts, each after a gap of ``ORDER`` - 1, and where each text's own symbols start."""
    pad = " " * (ORDER - 1)
    points = np.frombuffer((pad + pad.join(t + " " for t in texts)).encode("utf-32-le", "replace"), np.uint32)
    symbols = _symbols()[points]
    starts = np.cumsum([ORDER - 1] + [len(t) + ORDER for t in texts[:-1]])
    keep = (symbols > 0) | (np.append(1, symbols[:-1]) > 0)
    for k in range(ORDER - 1):
        keep[starts - 1 - k] = True
    return symbols[keep], np.cumsum(keep)[starts - 1]


def grams(symbols: np.ndarray, order: int) -> np.ndarray:
    """The sequence of ``order`` symbols that ends at each symbol from the ``ORDER``-th on."""
    out = np.zeros(max(0, len(symbols) - ORDER + 1), np.int64)
    for k in range(ORDER - order, ORDER):
        out = (out << BITS) | symbols[k : k + len(out)]
    return out


class CharacterModel:
    """Interpolated Kneser-Ney probabilities of one language, by sorted hash arrays."""

    def __init__(self, texts: list[str], discount: float = 0.75):
        self.levels = []
        keys, counts = np.unique(grams(encode(texts)[0], ORDER), return_counts=True)
        for order in range(ORDER, 0, -1):
            contexts, at = np.unique(keys >> BITS, return_inverse=True)
            total = np.bincount(at, counts)
            kinds = np.bincount(at)
            self.levels.append((keys, (counts - discount) / total[at], contexts, discount * kinds / total))
            # below the highest order, a sequence counts once for each symbol seen before it
            keys, counts = np.unique(keys & ((1 << BITS * (order - 1)) - 1), return_counts=True)

    @staticmethod
    def _found(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, otherwise: float) -> np.ndarray:
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return np.where(keys[at] == wanted, values[at], otherwise)

    def log2(self, wanted: np.ndarray) -> np.ndarray:
        """The log2 probability of the last symbol of each sequence after the ones before it."""
        p = np.full(len(wanted), 1 / (1 << BITS))
        for order, (keys, share, contexts, weight) in zip(range(1, ORDER + 1), reversed(self.levels)):
            own = wanted & ((1 << BITS * order) - 1)
            p = self._found(keys, share, own, 0.0) + self._found(contexts, weight, own >> BITS, 1.0) * p
        return np.log2(p)


@dataclass
class LanguageIdentifier:
    """Models of all languages with their calibration."""

    languages: list[str]
    models: list[CharacterModel]
    limits: np.ndarray | None = None
    sharpness: float = 20.0

    def cross_entropies(self, texts: list[str]) -> np.ndarray:
        """Bits per symbol of each text (rows) under each language (columns)."""
        symbols, starts = encode(texts)
        wanted = grams(symbols, ORDER)
        seen = np.zeros(1 << BITS * ORDER, bool)
        seen[wanted] = True
        distinct = np.flatnonzero(seen)
        place = np.zeros(len(seen), np.int32)
        place[distinct] = np.arange(len(distinct))
        wanted = place[wanted]
        first = np.minimum(starts - ORDER + 1, len(wanted) - 1)
        sizes = np.diff(np.append(first, len(wanted)))
        return np.stack([-np.add.reduceat(m.log2(distinct)[wanted], first) / np.maximum(sizes, 1) for m in self.models], 1)

    def calibrate(self, texts: list[str], languages: list[str]) -> None:
        """Fix the rejection limits and the sharpness of scores on texts that the models have not seen."""
        self.limits = np.full(len(self.languages), np.inf)
        if not texts:
            return
        bits = self.cross_entropies(texts)
        truth = np.array([self.languages.index(x) for x in languages])
        own = bits[np.arange(len(truth)), truth]
        for k in np.unique(truth):
            mine = own[truth == k]
            self.limits[k] = np.quantile(mine, 0.99) + 2 * mine.std() + 0.1
        loss = lambda s: -np.log(np.maximum(_posterior(bits, s)[np.arange(len(truth)), truth], 1e-9)).mean()
        self.sharpness = min((1.0, 2.0, 5.0, 10.0, 20.0), key=loss)

    def predict(self, texts: list[str | None]) -> pd.DataFrame:
        """Language, score and rejection of each text."""
        out = pd.DataFrame({"lang_pred": UNKNOWN, "score": 0.0, "rejected": True}, index=range(len(texts)))
        usable = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))]
        if not self.models:
            return out
        lang, score, rejected = (out[c].to_numpy(copy=True) for c in out)
        while usable:
            size, n = 0, 0
            while n < len(usable) and (not n or size < CHUNK):
                size += len(texts[usable[n]])
                n += 1
            now, usable = usable[:n], usable[n:]
            bits = self.cross_entropies([texts[i] for i in now])
            best = bits.argmin(1)
            rows = np.arange(len(now))
            lang[now] = np.array(self.languages, object)[best]
            score[now] = _posterior(bits, self.sharpness)[rows, best]
            rejected[now] = bits[rows, best] > self.limits[best]
        return pd.DataFrame({"lang_pred": lang, "score": score, "rejected": rejected})


def _posterior(bits: np.ndarray, sharpness: float) -> np.ndarray:
    p = np.exp2(-sharpness * (bits - bits.min(1, keepdims=True)))
    return p / p.sum(1, keepdims=True)


def train(labelled: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE) -> LanguageIdentifier:
    """Learn from a bounded sample of ``text`` and ``lang``: the texts of each language with the lowest hashes."""
    usable = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text")
    sample = usable.withColumn("n", F.row_number().over(by_hash)).where(F.col("n") <= docs_per_language)
    texts: dict[str, list[str]] = {}
    for row in sample.orderBy("lang", "n").toLocalIterator():
        texts.setdefault(row.lang, []).append(row.text)
    texts = {lang: own for lang, own in texts.items() if any(map(str.isalpha, "".join(own)))}
    held = {lang: own[::5] if len(own) >= 10 else [] for lang, own in texts.items()}
    used = {lang: [t for i, t in enumerate(own) if len(own) < 10 or i % 5] for lang, own in texts.items()}
    model = LanguageIdentifier(list(texts), [CharacterModel(own) for own in used.values()])
    pairs = [(t, lang) for lang, own in held.items() for t in own if any(map(str.isalpha, t))]
    model.calibrate([t for t, _ in pairs], [lang for _, lang in pairs])
    return model


def identify(docs: DataFrame, model: LanguageIdentifier, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``rejected``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        return shared.value.predict(texts.tolist())

    named = docs.withColumn("_found", predicted(F.col(text)))
    return named.withColumns({c: F.col("_found")[c] for c in ("lang_pred", "score", "rejected")}).drop("_found")


def document_languages(docs: DataFrame, folds: int = 4, held_out: int = 2) -> DataFrame:
    """The language of every document, learnt from the labels of all folds but one."""
    fold = fold_of(F.col("doc_id"), folds)
    model = train(docs.where(fold != held_out))
    rows = docs.select("doc_id", "text", (fold == held_out).alias("held_out"))
    return identify(rows, model).select("doc_id", "held_out", "lang_pred", "score", "rejected")
