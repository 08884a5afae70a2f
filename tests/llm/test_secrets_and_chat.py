"""Secret scanning and chat formatting. All secrets and chats here are made up for the tests."""

import base64
import bz2
import gzip
import hashlib
import urllib.parse
import zlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from frostline.llm import chat_format as chat
from frostline.llm import secret_scan as secrets

SECRET = "password = hunter2hunter2"
KEY = "AKIA" + "Q7" * 8


@pytest.mark.parametrize(
    "wrapped",
    [
        urllib.parse.quote(SECRET, safe="").replace("p", "%70", 1),
        "".join(f"\\u{ord(c):04x}" for c in SECRET),
        base64.b64encode(SECRET.encode()).decode(),
        base64.b64encode(gzip.compress(SECRET.encode())).decode(),
        base64.b64encode(base64.b64encode(SECRET.encode())).decode(),
        urllib.parse.quote(base64.b64encode(gzip.compress(SECRET.encode())).decode(), safe=""),
        *("/cb/x"[:n] + base64.b64encode(SECRET.encode()).decode() for n in (2, 3, 4, 5)),
        "/cb/" + base64.b64encode(gzip.compress(SECRET.encode())).decode(),
        base64.encodebytes(b"x" * 45 + b" " + SECRET.encode()).decode(),
        base64.encodebytes(b"x" * 45 + b" " + SECRET.encode()).decode().replace("\n", "\\n"),
        base64.encodebytes(gzip.compress(bytes(range(256)) + SECRET.encode())).decode().replace("\n", "\r\n"),
        *(base64.b64encode(f"some{c} words {SECRET}".encode()).decode() for c in "\xa0\xad\ufeff\0"),
        urllib.parse.quote(f"\xa0{SECRET}").replace("password", "".join(f"%{ord(c):02x}" for c in "password")),
    ],
)
def test_wrapped_secrets_are_found_at_their_place(wrapped):
    text = f"Ünrelated words {wrapped} and more"
    hits = [f for f in secrets.find_in_text(text) if f[0] == "assign" and f[3]]
    assert hits
    kind, start, end, _ = max(hits, key=lambda f: f[2] - f[1])
    assert 16 <= start < end <= 16 + len(wrapped)
    assert SECRET not in secrets.redact_text(text, secrets.find_in_text(text))


@pytest.mark.parametrize("pack", [gzip.compress, bz2.compress, zlib.compress])
@pytest.mark.parametrize("before", [70 * 1024 * 1024, secrets.PIECE - 10])
def test_large_compressed_layers_are_scanned_to_their_end(pack, before):
    text = base64.b64encode(pack(b"\0" * before + SECRET.encode() + b"\0" * 100)).decode()
    assert [(kind, inner) for kind, _, _, inner in secrets.find_in_text(text)] == [("assign", True)]


def test_base_rules():
    text = f'Api_Key: "abc12" token="abc123" {KEY} AKIASHORT ' + "ab12" * 6
    found = secrets.find_in_text(text)
    assert [text[a:b] for _, a, b, inner in found if not inner] == ['token="abc123', KEY, "ab12" * 6]
    assert secrets.redact_text(text, found).count(secrets.PLACEHOLDER) == 3
    assert secrets.find_in_text(None) == secrets.find_in_text("") == []


def test_secret_report_on_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, KEY), (3, KEY), (None, "x " * 50_000 + SECRET)]
    out = secrets.secret_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.n_access for r in out) == [0, 0, 0, 1, 1] and sum(r.n_assign for r in out) == 1
    none = next(r for r in out if r.doc_id == 1)
    assert none.base_sha256 == hashlib.sha256(b"").hexdigest() and none.spans == ""
    kept = secrets.redact_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(kept) == 5 and {r.text for r in kept if r.doc_id == 3} == {secrets.PLACEHOLDER}


pieces = st.lists(st.sampled_from(["<", "|", "\\", "<|", "<|end|>", "</s>", "[INST]", "[/INST]", "[", "a", "ß", "\n", "<s>"]))


@given(pieces)
def test_escaping_is_reversible_and_hides_control_strings(parts):
    import pyarrow as pa

    text = "".join(parts)
    hidden = chat.escaped(pa.array([text]))[0].as_py()
    assert chat.unescaped(hidden) == text
    assert not any(c in hidden for c in ("<|", "</s>", "[INST]", "[/INST]", "<s>"))


@pytest.mark.parametrize("part_bytes", [1, 200, chat.PART_BYTES])
def test_conversations_round_trip(spark, part_bytes):
    said = [(c, t, r, x) for c in (1, 2, None) for t, r, x in
            [(0, "system", None), (1, "user", "<|end|>é"), (2, "assistant", "yes\n</s>"), (2, "assistant", "yes\n</s>"), (None, None, "")]]
    said += [(9, t, "assistant", f"{t} " * 20) for t in range(60)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        turns = spark.createDataFrame(said, "conv_id long, turn long, role string, text string")
        out = {r.conv_id: r for r in chat.conversation_digests(chat.format_conversations(turns, part_bytes)).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert set(out) == {1, 2, None, 9}
    for conv, row in out.items():
        mine = sorted((s for s in said if s[0] == conv), key=lambda s: (s[1] is not None, s[1] or 0))
        digest = hashlib.sha256("".join(f"{r or ''}\n{x or ''}\n" for _, _, r, x in mine).encode()).hexdigest()
        learned = "".join(x for _, _, r, x in mine if r == "assistant")
        assert (row.n_turns, row.turns_sha256, row.loss_chars) == (len(mine), digest, len(learned))
        assert row.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.conversation_digests(chat.format_conversations(turns)).count() == 0
