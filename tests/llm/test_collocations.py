"""Phrase mining against plain counters."""

import random
import re
from collections import Counter, defaultdict

from frostline.llm import collocations

DOCS = "doc_id long, text string, lang string, phrase long, share string"


def by_hand(rows, least, top):
    f, n = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", text):
            words = re.findall("[^ \t]+", piece)
            n[lang or "und"] += len(words)
            f[lang or "und"].update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, counts in f.items():
        candidates = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        inside = defaultdict(int)
        for p, a in candidates.items():
            for i in range(len(p)):
                for j in range(i + 2, len(p) + 1):
                    if j - i < len(p):
                        inside[p[i:j]] = max(inside[p[i:j]], a)
        best = []
        for p, a in candidates.items():
            if inside[p] < a:
                cuts = ((1000 * a * n[lang] // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
                score, k = min(cuts)
                best.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(best)[:top], 1)]
    return out


def test_equals_plain_counters(spark, monkeypatch):
    monkeypatch.setattr(collocations, "MIN_COUNT", 4)
    monkeypatch.setattr(collocations, "CHUNK_BYTES", 3000)
    rng = random.Random(8)
    word = lambda: rng.choice(["New", "york", "city", "of", "the", "é", "ß-x", " ", "a b", "\x00", "\x1c", "hall", f"w{rng.randrange(60)}"])
    fixed = ["new york city hall of the", "one two three four five six seven", "a a a a a a"]
    text = lambda: "".join((rng.choice(fixed) if rng.random() < 0.2 else word()) + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n"]) for _ in range(rng.randrange(60)))
    rows = [(i, text(), rng.choice(["en", "fr", None]), i, "clash") for i in range(300)]
    rows += [(None, None, "en", 0, None), (1, "", None, 0, None), (2, "only once here", "xx", 0, None), *rows[:20], (5, "new york " * 30_000, "en", 0, "")]
    for top in (2000, 25):
        out = collocations.top_phrases(spark.createDataFrame(rows, DOCS), top).collect()
        assert sorted(map(tuple, out)) == sorted(by_hand(rows, 4, top))


def test_exact_beyond_64_bits_and_no_documents(spark):
    phrases = [("en", 1, "a", "", 3 * 10**9 + 1), ("en", 1, "b", "", 2 * 10**9 + 3), ("en", 2, "a b", "a", 10**9 + 7)]
    frames = spark.createDataFrame(phrases, "lang string, size int, phrase string, prefix string, a long"), spark.createDataFrame([("en", 10**13 + 9)], "lang string, n long")
    assert collocations.score_phrases(*frames).first().score == 1000 * (10**9 + 7) * (10**13 + 9) // ((3 * 10**9 + 1) * (2 * 10**9 + 3))
    assert collocations.top_phrases(spark.createDataFrame([], DOCS)).count() == 0
