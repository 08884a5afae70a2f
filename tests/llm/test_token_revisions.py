"""Totals after inserts, revisions, deletes and replays equal a fresh count of what is left."""

import base64

from frostline.llm import token_rollups

DOCS = "source string, lang string, text string"


def test_revisions_leave_the_totals_of_a_fresh_count(spark, tmp_path):
    ranks = tmp_path / "bytes.tiktoken"
    ranks.write_bytes(b"\n".join(base64.b64encode(bytes([i])) + b" %d" % i for i in range(256)))
    docs = lambda rows: spark.createDataFrame(rows, DOCS)
    first = [("web", "en", "ab cd"), ("web", "en", "ab cd"), ("web", None, None), (None, "de", ""), ("books", "fr", "gone"), ("web", "en", "kept")]
    # one copy leaves, one text grows, one document moves to another source, and one is deleted
    old = [first[0], first[1], first[3], first[4], first[5]]
    new = [first[0], ("web", "de", "now with text"), ("web", "en", "kept and more")]
    rest = [first[2], *new]
    batches = [
        ("one", token_rollups.inserted(docs(first), str(ranks), "v1")),
        ("one", token_rollups.inserted(docs(first), str(ranks), "v1")),
        ("two", token_rollups.revised(docs(old), docs(new), str(ranks), "v1")),
        ("two", token_rollups.revised(docs(old), docs(new), str(ranks), "v1")),
        ("none", token_rollups.revised(docs(new), docs(new), str(ranks), "v1")),
    ]
    got = {tuple(r) for r in token_rollups.batch_totals(spark, batches).collect()}
    assert got == {tuple(r) for r in token_rollups.document_token_totals(docs(rest), str(ranks), "v1").collect()}
    assert got == {("web", "en", "v1", 2, 18), ("web", None, "v1", 1, 0), ("web", "de", "v1", 1, 13)}

    gone = token_rollups.revised(docs(rest), docs([]), str(ranks), "v1")
    assert token_rollups.batch_totals(spark, [*batches, ("three", gone)]).count() == 0


def test_totals_of_an_empty_table(spark, tmp_path):
    ranks = tmp_path / "bytes.tiktoken"
    ranks.write_bytes(b"YQ== 0")
    assert token_rollups.document_token_totals(spark.createDataFrame([], DOCS), str(ranks)).count() == 0
