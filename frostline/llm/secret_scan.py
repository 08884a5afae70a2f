"""Secret scan with a recursive decoding worklist.

Three kinds of secrets are searched: ``assign`` (a password, secret, token or
API key with its value), ``access`` (cloud access key ids) and ``hex`` (long
hexadecimal keys). The text itself is the first layer. Every layer that holds
percent escapes, Unicode escapes or base64 runs gives new layers with those
unwrapped; base64 of gzip, zlib or bzip2 data is decompressed. Base64 may be wrapped into lines and may
follow other letters, such as a path, without a gap: a run is decoded from each of its first four characters, and
every readable stretch of the result is a layer. New layers join the
worklist until none is left; a layer that was seen before is not taken
up again. Findings of inner layers are mapped back to the characters of the
original text that they came from.

Positions count code points; ends are exclusive.

Defined results: a null or empty text has no findings; equal rows have equal
findings; other columns are carried through, and ``findings`` is replaced if the
input has such a column. Texts are scanned whole. A few compressed bytes can expand to any
size, so they are unwrapped in pieces of ``PIECE`` bytes, one at a time; each piece begins with the
last ``OVERLAP`` bytes of the one before, for what lies across the cut.
"""

from __future__ import annotations

import binascii
import bz2
import hashlib
import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
PIECE = 4 * 1024 * 1024
OVERLAP = 1024 * 1024
PLACEHOLDER = "[SECRET]"
FINDINGS = "array<struct<kind:string,start:int,end:int,inner:boolean>>"

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_ESCAPE = re.compile(r"(?:%[0-9A-Fa-f]{2})+|(?:\\u[0-9A-Fa-f]{4})+|(?:\\x[0-9A-Fa-f]{2})+")
#: A run of base64, with the ends of lines that it is wrapped into, also escaped or quoted ones.
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}(?:[\x20\t]*(?:\r?\n|(?:\\r)?\\n)[\x20\t>]*[A-Za-z0-9+/_-]+)*")
_BREAK = re.compile(r"[\x20\t]*(?:\r?\n|(?:\\r)?\\n)[\x20\t>]*")
_URL_SAFE = str.maketrans("-_", "+/")
#: All secrets, escapes and base64 are ASCII, so none reaches beyond such a stretch; the shortest has 12 characters.
_STRETCH = re.compile(rb"[\t\n\r\x20-\x7e]{12,}")
_PACKED = re.compile(rb"\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda]|BZh[1-9]1AY&SY")


def scan_layer(text: str) -> list[tuple[str, int, int]]:
    """The findings of one layer as (kind, start, end), leftmost and without overlap within a kind."""
    found = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    return found + [("hex", *m.span()) for m in _HEX.finditer(text)]


def _decompressed(data: bytes) -> Iterator[bytes]:
    """The content of gzip, zlib or bzip2 data as far as it is there, in overlapping pieces; none for anything else."""
    packed = bz2.BZ2Decompressor() if data[:3] == b"BZh" else zlib.decompressobj(wbits=47)
    before = b""
    try:
        while not packed.eof:
            piece = packed.decompress(data, PIECE)
            data = b"" if isinstance(packed, bz2.BZ2Decompressor) else packed.unconsumed_tail
            if not piece:
                return
            yield before + piece
            before = (before + piece)[-OVERLAP:]
    except (zlib.error, OSError, ValueError):
        return


def _unescaped(run: str) -> str:
    if run[0] == "%":
        return bytes.fromhex(run.replace("%", "")).decode("utf-8", "replace")
    if run[1] == "x":
        return bytes.fromhex(run.replace("\\x", "")).decode("utf-8", "replace")
    text = bytes.fromhex(run.replace("\\u", "")).decode("utf-16-be", "replace")
    return text.encode("utf-8", "replace").decode("utf-8")


class _Layer:
    """A text with, for each of its characters, where it began and ended in the original."""

    def __init__(self, text: str, starts, ends):
        self.text, self.starts, self.ends = text, starts, ends

    def origin(self, start: int, end: int) -> tuple[int, int]:
        return self.starts[start], self.ends[end - 1]


def _inner_layers(layer: _Layer):
    """The layers one step further in."""
    text = layer.text
    pieces, starts, ends, at = [], [], [], 0
    for m in _ESCAPE.finditer(text) if "%" in text or "\\" in text else ():
        plain = _unescaped(m.group())
        first, last = layer.origin(*m.span())
        pieces += [text[at : m.start()], plain]
        starts += [*layer.starts[at : m.start()], *[first] * len(plain)]
        ends += [*layer.ends[at : m.start()], *[last] * len(plain)]
        at = m.end()
    if pieces:
        yield _Layer("".join(pieces) + text[at:], [*starts, *layer.starts[at:]], [*ends, *layer.ends[at:]])
    for m in _BASE64.finditer(text):
        run, spots = m.group(), range(*m.span())
        if "\n" in run or "\\" in run:
            breaks = [b.span() for b in _BREAK.finditer(text, *m.span())]
            lines = [*zip([m.start(), *(end for _, end in breaks)], [*(start for start, _ in breaks), m.end()])]
            run, spots = "".join(text[a:b] for a, b in lines), [i for a, b in lines for i in range(a, b)]
        run = run.translate(_URL_SAFE)
        for skip in range(4):
            size = len(run) - skip
            size -= size % 4 == 1
            data = binascii.a2b_base64(run[skip : skip + size] + "=" * (-size % 4))
            for found in _STRETCH.finditer(data):
                # byte i has its bits in the characters from 8 i // 6 to (8 i + 7) // 6
                places = range(*found.span())
                yield _Layer(
                    found.group().decode("ascii"),
                    [layer.starts[spots[skip + 8 * i // 6]] for i in places],
                    [layer.ends[spots[skip + (8 * i + 7) // 6]] for i in places],
                )
            for found in _PACKED.finditer(data):
                first, last = layer.starts[spots[skip + 8 * found.start() // 6]], layer.ends[spots[-1]]
                for piece in _decompressed(data[found.start() :]):
                    for inner in _STRETCH.findall(piece):
                        yield _Layer(inner.decode("ascii"), [first] * len(inner), [last] * len(inner))


def find_in_text(text: str | None) -> list[tuple[str, int, int, bool]]:
    """All findings of a text and its inner layers as (kind, start, end, inner), by start and kind."""
    if not text:
        return []
    outer = scan_layer(text)
    found = {span: False for span in outer}
    # layers are made when their turn comes, so that only one piece of each depth is held
    work = [_inner_layers(_Layer(text, range(len(text)), range(1, len(text) + 1)))]
    seen = set()
    while work:
        layer = next(work[-1], None)
        if layer is None:
            work.pop()
            continue
        key = (hashlib.blake2b(layer.text.encode("utf-8", "replace"), digest_size=16).digest(), layer.starts[0])
        if key not in seen:
            seen.add(key)
            work.append(_inner_layers(layer))
            for kind, start, end in scan_layer(layer.text):
                found.setdefault((kind, *layer.origin(start, end)), True)
    order = lambda f: (f[1], KINDS.index(f[0]), f[2])
    return [(*span, found[span]) for span in sorted(found, key=order)]


def redact_text(text: str, findings) -> str:
    """``text`` with every stretch covered by findings replaced by the placeholder."""
    out, at = [], 0
    for _, start, end, _ in findings:
        if end <= at:
            continue
        if start >= at:
            out += [text[at:start], PLACEHOLDER]
        at = end
    return "".join(out) + text[at:]


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``findings``: kind, start, end, and whether it lay in an inner layer."""

    @F.pandas_udf(FINDINGS)
    def findings(texts: pd.Series) -> pd.Series:
        names = ("kind", "start", "end", "inner")
        return pd.Series([[dict(zip(names, f)) for f in find_in_text(t)] for t in texts])

    return docs.withColumn("findings", findings(F.col(text)))


def redact_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with secrets replaced by a placeholder; every row stays."""

    @F.pandas_udf("string")
    def redacted(texts: pd.Series) -> pd.Series:
        return pd.Series([t and redact_text(t, find_in_text(t)) for t in texts], dtype=object)

    return docs.withColumn(text, redacted(F.col(text)))


def _joined(findings: Column) -> Column:
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: findings of its own text by kind, a digest of their places, and the places of all findings."""
    found = find_secrets(docs.select("doc_id", "text")).withColumn("_outer", F.filter("findings", lambda f: ~f["inner"]))
    count = lambda kind: F.size(F.filter("_outer", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")
    digest = F.sha2(_joined(F.col("_outer")).cast("binary"), 256)
    return found.select(
        "doc_id", *map(count, KINDS), digest.alias("base_sha256"), _joined(F.col("findings")).alias("spans")
    )
