"""URL rules against a plain loop over all rules. All URLs are made up for the test."""

import random
import re

from frostline.llm import url_rules

PAGES = "page_id long, url string"


def judged(spark, pages, rules, **options):
    frames = spark.createDataFrame(pages, PAGES), spark.createDataFrame(rules, url_rules.RULES)
    return url_rules.judge_urls(*frames, **options).collect()


def by_hand(url, rules, default="allow"):
    """(host, path, rule, verdict) by trying every rule."""
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [
        (len(h + p), len(h), v == "block", h + p, v)
        for h, p, v in rules
        if None not in (h, p, v) and (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    return (host, path, *(max(fits)[3:] if fits else (None, default)))


def test_equals_a_loop_over_all_rules(spark):
    rng = random.Random(4)
    host = lambda: ".".join(rng.choice(["a", "b", "É", "www", "com", ""]) for _ in range(rng.randrange(1, 5)))
    path = lambda: "".join(rng.choice(["/", "/", "en", "e", "x", "."]) for _ in range(rng.randrange(6)))
    rules = [(host(), path(), rng.choice(["allow", "block"])) for _ in range(60)]
    rules += [(None, "/", "block"), ("com", None, "block"), ("com", "/", None), ("a", "/e", "allow"), ("a", "/e", "block")]
    urls = [f"http://{host()}{rng.choice(['/', '', '?'])}{path()}{rng.choice(['', '?q=/en/', '#/x', '://b'])}" for _ in range(600)]
    urls += [None, "", "no scheme", "://", "HTTP://A.CoM/En/", "ftp://É.com/en/", *urls[:5], "http://a/" + "en/" * 20_000, "http://" + "a." * 20_000]
    for default in ("allow", "block"):
        out = judged(spark, list(enumerate(urls)), rules, default=default)
        assert len(out) == len(urls)
        assert all(tuple(r)[2:] == by_hand(urls[r.page_id], rules, default) for r in out)


def test_site_rules(spark):
    urls = ["http://example.com/en/1", "http://www.example.com/en/1", "http://x.example.com/en", "http://a.net/es/", "http://a.net/de/", "http://example.com"]
    pages = spark.createDataFrame([(i, u, "clash", 1) for i, u in enumerate(urls)], f"{PAGES}, host string, row long")
    out = {r.page_id: (r.rule, r.verdict) for r in url_rules.page_verdicts(pages).collect()}
    assert [out[i] for i in range(6)] == [
        ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("com/", "allow"), ("net/es/", "block"), (None, "allow"), (None, "allow"),
    ]


def test_repeated_rows_no_rules_and_no_pages(spark):
    twice = [(1, "http://a.com/"), (1, "http://a.com/"), (None, None)]
    assert sorted((r.rule, r.verdict) for r in judged(spark, twice, [("com", "/", "block")]) if r.url) == [("com/", "block")] * 2
    assert [r.verdict for r in judged(spark, twice, [])] == ["allow"] * 3
    assert judged(spark, [], [("com", "/", "block")]) == []
