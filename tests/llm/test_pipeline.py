"""The corpus pipeline on made-up documents: which rows leave each stage, whatever columns come along."""

import random

import pytest

import corpus_pipeline
from frostline.llm import token_rollups

# names that the operators use for columns of their own
CLASHING = ["_lang", "node", "bands", "n_shingles", "component_id", "_row", "weight", "epochs", "n_tokens", "epoch", "position", "kept", "_carried", "c0", "a.b"]
SECRET = "AKIA" + "Q7" * 8  # made up


def prose(seed, n=120):
    rng = random.Random(seed)
    common = "the river and its old stones kept a slow song for the town of mills".split()
    return " ".join(rng.choice(common) + rng.choice(["", "", "", "".join(rng.choices("abcdefghij", k=3))]) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    item = prose(1000, 40)
    texts = {i: prose(i) for i in range(40)}
    texts |= {50: "too short", 51: prose(3), 52: f"{prose(52)} {item} {prose(53)}", 53: f"{prose(54)} {SECRET} {prose(55)}"}
    rows = [(i, text, "en", "ab"[i % 2], len(text), *[f"{c}{i}" for c in CLASHING]) for i, text in texts.items()]
    rows += [(None, None, None, None, None, *[None] * len(CLASHING))]
    spark.createDataFrame(rows, ["doc_id", "text", "lang", "source", "n_chars", *CLASHING]).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(7, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_rows_that_leave_each_stage(spark, folder, tmp_path):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = corpus_pipeline.run(spark, folder, str(tmp_path / "out"))
    stages = [spark.read.parquet(f"{tmp_path}/out/{k}-{name.replace(' ', '-')}") for k, (name, _) in enumerate(corpus_pipeline.STAGES)]
    ids = [{r.doc_id for r in stage.select("doc_id").collect()} for stage in stages]
    clean = {*range(40)}
    assert ids[0] == clean | {51, 52, 53}
    assert ids[1] == ids[0] - {51}  # a copy of 3
    assert ids[2] == ids[3] == ids[1] - {52}
    assert ids[4] <= ids[3]
    assert all(stage.columns == docs.columns for stage in stages[:4]) and out.columns[: len(docs.columns)] == docs.columns
    assert {"mixture_n_tokens", "mixture_position"} <= {*out.columns}
    redacted = stages[3].where("doc_id = 53").first()
    assert SECRET not in redacted.text and redacted.n_chars == len(redacted.text)
    for stage in stages:
        assert all(r[c] == f"{c}{r.doc_id}" for r in stage.collect() for c in CLASHING)


def test_stages_on_no_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0


def test_token_counts_of_very_long_white_space(spark, tmp_path):
    import base64

    ranks = tmp_path / "ranks"
    ranks.write_text("".join(f"{base64.b64encode(bytes([b])).decode()} {b}\n" for b in range(256)))
    texts = ["a" + " " * 1_000_000 + "b", "\n" * 5000, "a b", None, ""]
    out = token_rollups.with_token_counts(spark.createDataFrame([(t,) for t in texts], "text string"), str(ranks)).collect()
    assert [r.n_tokens for r in out] == [1_000_002, 5000, 3, 0, 0]
