"""Training-data operators on small made-up tables with nulls, repeats, ties and empty tables."""

import random
from collections import Counter

import numpy as np
import pytest

from frostline.llm import backoff_lm, decontaminate, language_id, near_duplicates, page_text, quality_rules, source_mixing
from frostline.llm.components import connected_components
from frostline.llm.token_rollups import TokenRollup

DOCS = "doc_id long, text string, lang string, source string"
ODD = [(None, None, None, None), (901, "", "en", "a"), (902, "one", None, "a"), (902, "one", None, "a")]


def prose(seed: int, n: int = 120, words: str = "the river and its old stones kept a slow song for the town of mills") -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(words.split()) + rng.choice(["", "", "", f"{rng.randrange(999)}x".translate(str.maketrans("0123456789", "abcdefghij"))]) for _ in range(n))


def frame(spark, rows, schema=DOCS):
    return spark.createDataFrame(rows, schema)


def test_quality_rules_reject_symbols_and_short_texts(spark):
    rows = [(i, prose(i), "en", "a") for i in range(40)]
    rows += [(50, prose(50).replace(" ", "### "), "en", "a"), (51, "same three words " * 60, "en", "a"), *ODD]
    out = {r.doc_id: r for r in quality_rules.document_verdicts(frame(spark, rows)).collect()}
    assert all(out[i].kept for i in range(40))
    assert not out[50].kept and not out[50].base_failed and out[51].base_failed and out[51].n_repeat_words == 180
    assert out[None].n_words == 0 and out[901].base_failed and out[902].word_chars == 3
    assert quality_rules.document_verdicts(frame(spark, [])).count() == 0


def test_main_text_without_chrome_and_host_template(spark):
    plain = "<body><div class=x>Shop Help</div><div>{}<br>more &amp; more</div><div>Terms apply</div></body>"
    pages = [(i, f"http://h/{i}", plain.format(f"Story {i}")) for i in range(4)]
    pages += [(9, "http://one/", '<nav>Menu</nav><article><h1>Tïtle</h1><p>a  b<b>c</b><p>d<script>var x="<p>";</script></article><footer>f</footer>'), (10, None, None), (11, "", "")]
    out = {r.page_id: r.text for r in page_text.page_texts(frame(spark, pages, "page_id long, url string, html string")).collect()}
    assert [out[i] for i in range(4)] == [f"Story {i} more & more" for i in range(4)]
    assert out[9] == "Tïtle\na bc\nd" and out[10] == out[11] == ""


def test_template_decides_on_pages_with_articles(spark):
    notice = "<article><div>All rights kept</div><p>{}</p></article>"
    teasers = "<div>{}</div><article>Read {} too</article>"
    pages = [(i, f"http://notice/{i}", notice.format(prose(i))) for i in range(4)]
    pages += [(10 + i, f"http://teasers/{i}", teasers.format(prose(10 + i), "this")) for i in range(4)]
    pages += [(20 + i, f"http://copies/{i}", f"<article><p>{prose(20)}</p><p>Copy {i}</p></article>") for i in range(4)]
    out = {r.page_id: r.text for r in page_text.page_texts(frame(spark, pages, "page_id long, url string, html string")).collect()}
    assert all(out[i] == prose(i) for i in (*range(4), *range(10, 14)))
    assert all(out[20 + i] == f"{prose(20)}\nCopy {i}" for i in range(4))


def test_decontamination_finds_copies_and_rewordings(spark):
    item = prose(1000, 40)
    words = item.split()
    reworded = " ".join(w for i, w in enumerate(words) if i % 7 != 3)
    rows = [(i, prose(i, 200), "en", "a") for i in range(30)]
    rows += [(100, prose(100) + " " + item.upper().replace(" ", ",  ") + " " + prose(101), "en", "a"), (101, prose(102) + " " + reworded, "en", "a"), *ODD]
    bench = frame(spark, [(7, item), (8, None), (9, "too short")], "item_id long, text string")
    found = decontaminate.find_leaks(frame(spark, rows), bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(100, 7), (101, 7)}
    assert decontaminate.find_leaks(frame(spark, rows), bench.limit(0)).count() == 0


@pytest.mark.parametrize("copies", [200_000, 1])
def test_short_items_are_found_word_for_word(spark, monkeypatch, copies):
    monkeypatch.setattr(decontaminate, "COPIES", copies)
    item, other = "Who painted the blue heron?", "who painted the red barn"
    texts = {1: f"{prose(1)} who  PAINTED the blue\nheron {prose(2)}", 2: f"{prose(3)} who painted the heron blue", 3: other, 4: f"{item} {other} {item}", 5: "", 6: None}
    bench = frame(spark, [(7, item), (8, other), (9, item), (10, "the river"), (11, prose(1000, 40))], "item_id long, text string")
    found = decontaminate.find_leaks(frame(spark, [(i, t, "en", "a") for i, t in texts.items()]), bench).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 7), (1, 9), (3, 8), (4, 7), (4, 8), (4, 9)]
    assert {r.coverage for r in found} == {1.0}


def test_leaked_documents_without_an_id_are_removed(spark):
    item = prose(1000, 40)
    rows = [(i, prose(i, 200), "en", "a") for i in range(30)] + [(None, f"{prose(100)} {item}", "en", "a"), (None, prose(101), "en", "a"), *ODD]
    left = decontaminate.without_leaks(frame(spark, rows), frame(spark, [(7, item)], "item_id long, text string")).collect()
    assert len(left) == len(rows) - 1 and not any(item in (r.text or "") for r in left)


@pytest.mark.parametrize("length", [130, 300, 900])
def test_decontamination_finds_long_items(spark, length):
    rng = random.Random(length)
    made_up = lambda n: " ".join("".join(rng.choices("abcdefgh", k=4)) for _ in range(n))
    items = [made_up(length) for _ in range(8)]
    rows = [(i, f"{made_up(50 + 3 * i)} {item} {made_up(90)}", "en", "a") for i, item in enumerate(items)]
    rows += [(100 + i, made_up(300), "en", "a") for i in range(20)]
    # a single passage of an item is not the item
    rows += [(200 + i, f"{made_up(40)} {' '.join(item.split()[:40])} {made_up(400)}", "en", "a") for i, item in enumerate(items)]
    found = decontaminate.find_leaks(frame(spark, rows), frame(spark, [*enumerate(items)], "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(8)}


def test_common_subsequence_equals_dynamic_programming():
    rng = random.Random(3)
    for _ in range(200):
        a, b = ([rng.randrange(6) for _ in range(rng.randrange(1, 20))] for _ in range(2))
        best = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1, j + 1] = best[i, j] + 1 if x == y else max(best[i, j + 1], best[i + 1, j])
        assert decontaminate.common_subsequence(a, b) == best[-1, -1]


@pytest.mark.parametrize("mixture", [source_mixing.Mixture(), source_mixing.Mixture(max_repeats=1.5), source_mixing.Mixture(entropy=1.0)])
def test_mixture_meets_weights_and_limits(spark, mixture):
    rows = [(i, "w " * 10, "en", s) for i, s in enumerate(["big"] * 900 + ["mid"] * 300 + ["low"] * 100)] + ODD
    out = source_mixing.mixture_manifest(frame(spark, rows), mixture).toPandas()
    share = out.groupby("source").n_tokens.sum() / out.n_tokens.sum()
    weight = out.groupby("source").weight.first()
    assert (share - weight).abs().max() < 0.01 and abs(out.n_tokens.sum() - 13_000) < 60
    once = out[out.doc_id != 902]  # two equal rows are drawn as two documents
    assert once.groupby(["source", "doc_id"]).size().max() <= np.ceil(mixture.max_repeats)
    if mixture.entropy:
        assert -(weight * np.log2(weight)).sum() <= mixture.entropy + 0.01
    assert source_mixing.mixture_manifest(frame(spark, []), mixture).count() == 0


def test_language_is_told_from_held_out_texts(spark):
    german = "der fluss und die alten steine sangen ein langsames lied"
    rows = [(i, prose(i) if i % 2 else prose(i, words=german), "en" if i % 2 else "de", "a") for i in range(80)] + ODD
    out = language_id.document_languages(frame(spark, rows)).collect()
    assert all(r.lang_pred == ("en" if r.doc_id % 2 else "de") for r in out if r.doc_id is not None and r.doc_id < 80)
    assert [r.lang_pred for r in out if r.doc_id in (None, 901)] == ["und", "und"] and any(r.held_out for r in out)
    assert {r.lang_pred for r in language_id.document_languages(frame(spark, ODD[:2])).collect()} == {"und"}


def test_automaton_probabilities_sum_to_one():
    words = {b"a": 50, b"b": 30, b"": 20}
    automaton = backoff_lm.build_automaton(words, {(b"a", b"b"): 20, (b"b", b""): 9}, 100, 3)
    unigram = np.log10((np.array([50, 30, 20, 0]) + 1) / 104)
    states = np.array([0, 1, 2, -1])
    for before in (0, 1, 2, -1):
        total = sum(10 ** automaton.steps(np.array([before, s]), np.array([0]), np.array([0.0, u]))[1] for s, u in zip(states, unigram))
        assert total == pytest.approx(1)


def test_language_model_on_odd_rows(spark):
    out = backoff_lm.document_scores(frame(spark, [(i, prose(i), "en", "a") for i in range(30)] + ODD)).collect()
    assert len(out) == 34 and [r.n_tokens for r in out if r.doc_id in (None, 901)] == [1, 1]
    assert backoff_lm.document_scores(frame(spark, [])).count() == 0


def test_rare_pairs_count_in_a_large_corpus(spark):
    filler = " ".join(f"w{i % 500}" for i in range(60_000))
    rows = [(1, filler, True), (2, "zebra quokka", True), (3, "zebra quokka", True), (4, "zebra quokka", False), (5, "quokka zebra", False)]
    out = {r.doc_id: r for r in backoff_lm.score_texts(frame(spark, rows, "doc_id long, text string, learn boolean")).collect()}
    assert out[4].score > out[4].base_score + 2
    assert out[5].score < out[4].score - 2


@pytest.mark.parametrize(("block_chars", "range_tokens"), [(12_000_000, 2_000_000), (400, 100)])
def test_scores_equal_the_whole_automaton(spark, monkeypatch, block_chars, range_tokens):
    monkeypatch.setattr(backoff_lm, "BLOCK_CHARS", block_chars)
    monkeypatch.setattr(backoff_lm, "RANGE_TOKENS", range_tokens)
    rows = [(i, prose(i), i % 4 > 0) for i in range(30)]
    tokens = {i: [*text.encode().split(), b""] for i, text, _ in rows}
    learnt = [tokens[i] for i, _, learn in rows if learn]
    words = Counter(w for t in learnt for w in t)
    pairs = Counter(p for t in learnt for p in zip(t, t[1:]))
    n, v, number = words.total(), len(words), {w: i for i, w in enumerate(words)}
    whole = backoff_lm.build_automaton(words, pairs, n, v)
    for r in backoff_lm.score_texts(frame(spark, rows, "doc_id long, text string, learn boolean")).collect():
        states = np.array([number.get(w, -1) for w in tokens[r.doc_id]])
        unigram = np.log10((np.array([words[w] for w in tokens[r.doc_id]]) + 1) / (n + v + 1))
        assert r.score == pytest.approx(whole.steps(states, np.array([0]), unigram).sum())


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(5)
    base = [f"w{i}" for i in range(80)]
    texts = [" ".join(w if rng.random() > 0.02 else f"x{rng.randrange(10**6)}" for w in base) for _ in range(700)]
    texts += ["a b", "A b", prose(1), prose(1), prose(2)]
    out = near_duplicates.document_classes(frame(spark, [(i, t, "en", "a") for i, t in enumerate(texts)] + ODD)).collect()
    sets = [set(near_duplicates.shingles(t).tolist()) for t in texts]
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if root[i] != root[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    found = {r.doc_id: r for r in out}
    assert [found[i].component_id for i in range(len(texts))] == root
    assert found[901].kept and found[901].n_shingles == 0 and found[902].n_shingles == 1
    assert near_duplicates.document_classes(frame(spark, [])).count() == 0


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(200)] + [(500, 501), (501, 500), (7, 7)]
    out = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.root for r in out} == {i: 0 for i in range(201)} | {500: 500, 501: 500}


def test_rollup_counts_each_batch_once(spark, tmp_path):
    changes = lambda rows: spark.createDataFrame(rows, "source string, lang string, tokenizer string, n_tokens long, sign int")
    rollup = TokenRollup(spark, str(tmp_path / "rollup"))
    assert rollup.totals().count() == 0
    first = changes([("a", "en", "v1", 10, 1), ("a", "en", "v1", 5, 1), (None, None, "v1", 0, 1)])
    assert rollup.commit("b1", first) and not rollup.commit("b1", first)
    assert rollup.commit("b2", changes([("a", "en", "v1", 10, -1), ("a", "en", "v2", 12, 1), (None, None, "v1", 0, -1)]))
    assert rollup.commit("b3", changes([]))
    assert {tuple(r) for r in rollup.totals().collect()} == {("a", "en", "v1", 1, 5), ("a", "en", "v2", 1, 12)}


@pytest.mark.parametrize(
    "page, text",
    [
        (f"<article><p>{'long ' * 60}</p></article><div>{'also main ' * 28}</div>", ("long " * 60).strip() + "\n" + ("also main " * 28).strip()),
        ("<p>If a < b then c is large", "If a < b then c is large"),
        ("<p>Cut off <div cla", "Cut off"),
        ('<body class="single has-sidebar"><p>Text</p></body>', "Text"),
        ('<article><header class="entry-header"><h1>Title</h1></header><p>Text</p></article>', "Title\nText"),
        ('<header class="top"><h1>Site</h1></header><article><p>Text</p><div class="comments">Nice</div></article>', "Text"),
    ],
)
def test_no_text_of_the_article_is_lost(page, text):
    assert page_text.main_text(page) == text


def test_menus_without_telling_names_are_found_by_the_template(spark):
    page = "<body><div>Home Shop</div><div><p>{}</p></div><div>{}</div></body>"
    pages = [(i, f"http://h/{i}", page.format(prose(i), "Our terms")) for i in range(5)]
    out = page_text.page_texts(frame(spark, pages, "page_id long, url string, html string")).collect()
    assert all(r.text == prose(r.page_id) for r in out)
    assert page_text.main_text(pages[0][2]) == f"Home Shop\n{prose(0)}\nOur terms"
