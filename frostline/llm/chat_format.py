"""Chat formatting by columnar byte assembly.

A conversation becomes one text::

    <|turn|>user<|text|>How are you?<|end|><|turn|>assistant<|text|>Fine.<|end|>

together with its loss mask: the places of the assistant's texts. Control
strings inside roles and texts get a backslash after their first character
(``<|`` becomes ``<\\|``; one that has backslashes already gets one more), so
nobody can forge a turn and the original can be read back exactly.

Rows are dealt out by conversation and sorted by turn. Each task then works on
Arrow batches: segment lengths are summed to offsets, and headers and contents
are scattered into one preallocated buffer that becomes the result's text column. A
conversation longer than ``part_bytes`` is given out in consecutive parts cut
between turns, so memory does not grow with its length.

Defined results: null roles and texts count as empty; rows with equal turn
numbers are ordered by role and text, and repeated rows are kept as turns of
their own; rows without a conversation id form one conversation; other
columns are ignored. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
LEARNED_ROLE = "assistant"
PART_BYTES = 16 * 1024 * 1024

#: Control strings of this template and of other common ones: <| <s> </s> [INST] [/INST].
_CONTROL = r"(\||/?s>|/?INST\])"
_ADD = (r"([<\[])(\\*)" + _CONTROL, r"\1\\\2\3")
_REMOVE = re.compile(r"([<\[])\\(\\*)" + _CONTROL)


def escaped(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.fill_null(texts, ""), pattern=_ADD[0], replacement=_ADD[1])


def unescaped(text: str) -> str:
    return _REMOVE.sub(r"\1\2\3", text)


def _bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of a string column, and where each value starts and how long it is."""
    strings = strings.cast(pa.large_string())
    _, offsets, data = strings.buffers()
    at = np.frombuffer(offsets, np.int64)[strings.offset : strings.offset + len(strings) + 1]
    return np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8), at[:-1], np.diff(at)


def assemble(columns: list[pa.Array]) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate string columns row by row into one buffer; returns it and the end of each row."""
    parts = [_bytes(c) for c in columns]
    sizes = np.stack([size for _, _, size in parts], axis=1)
    ends = np.cumsum(sizes.ravel()).reshape(sizes.shape)
    out = np.empty(int(ends[-1, -1]) if len(ends) else 0, np.uint8)
    for k, (data, starts, size) in enumerate(parts):
        within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        out[np.repeat(ends[:, k] - size, size) + within] = data[np.repeat(starts, size) + within]
    return out, ends[:, -1] if len(ends) else np.empty(0, np.int64)


def _formatted(rows: pa.Table, first: np.ndarray, part: int) -> pa.RecordBatch:
    """Rows of whole conversations as one record each. ``first`` has the index of each one's first row."""
    roles, texts = (escaped(rows[c].combine_chunks()) for c in ("role", "text"))
    fixed = lambda s: pa.array([s]).take(pa.array(np.zeros(len(rows), np.int64)))
    buffer, ends = assemble([fixed(TURN), roles, fixed(TEXT), texts, fixed(END)])
    last = np.append(first[1:], len(rows)) - 1
    offsets = np.append(0, ends[last]).astype(np.int64)
    text = pa.Array.from_buffers(pa.large_string(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(buffer)])
    n_roles, n_texts = (pc.utf8_length(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in (roles, texts))
    stop = np.cumsum(n_roles + n_texts + len(TURN + TEXT + END))
    begun = np.repeat(np.append(0, stop[last[:-1]]), last - first + 1)
    text_end = stop - begun - len(END)
    learned = pc.equal(pc.fill_null(rows["role"].combine_chunks(), ""), LEARNED_ROLE).to_numpy(zero_copy_only=False)
    per_conversation = np.add.reduceat(learned.astype(np.int64), first)
    spans = pa.StructArray.from_arrays(
        [pa.array((text_end - n_texts)[learned]), pa.array(text_end[learned])], names=["start", "end"]
    )
    loss = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(per_conversation)), pa.int32()), spans)
    parts = np.zeros(len(first), np.int32)
    parts[0] = part
    columns = [rows["conv_id"].combine_chunks().take(pa.array(first)), pa.array(parts), text.cast(pa.string()), loss]
    return pa.RecordBatch.from_arrays(columns, names=["conv_id", "part", "text", "loss"])


def _first_rows(rows: pa.Table) -> np.ndarray:
    ids = rows["conv_id"].combine_chunks()
    if len(ids) < 2:
        return np.zeros(len(ids), np.int64)
    same = pc.fill_null(pc.equal(ids[1:], ids[:-1]), False)
    both_null = pc.and_(pc.is_null(ids[1:]), pc.is_null(ids[:-1]))
    return np.append(0, np.flatnonzero(~pc.or_(same, both_null).to_numpy(zero_copy_only=False)) + 1)


def format_conversations(turns: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """One row per conversation (or part of a very long one): conv_id, part, text, loss.

    ``loss`` lists the spans of ``text``, in code points, that a model learns from.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, opened, part = None, None, 0  # opened: the conversation whose first parts are out already
        for batch in batches:
            rows = pa.Table.from_batches([batch] if held is None else [*held.to_batches(), batch])
            if not len(rows):
                continue
            first = _first_rows(rows)
            full = rows[first[-1] :].nbytes >= part_bytes
            cut = len(rows) if full else first[-1]
            if cut:
                begun = first if full else first[:-1]
                part = part if opened == [rows["conv_id"][0].as_py()] else 0
                yield _formatted(rows[:cut], begun, part)
                part = part + 1 if len(begun) == 1 else 1
                opened = [rows["conv_id"][-1].as_py()] if full else None
            held = rows[cut:]
        if held is not None and len(held):
            part = part if opened == [held["conv_id"][0].as_py()] else 0
            yield _formatted(held, _first_rows(held), part)

    kind = turns.schema["conv_id"].dataType.simpleString()
    return _by_conversation(turns).mapInArrow(
        task, f"conv_id {kind}, part int, text string, loss array<struct<start:bigint,end:bigint>>"
    )


def _by_conversation(turns: DataFrame) -> DataFrame:
    return (
        turns.select("conv_id", "turn", "role", "text")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
    )


def parse_turns(text: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    turns = (piece.split(TEXT) for piece in text.split(TURN)[1:])
    return [(unescaped(role), unescaped(said.removesuffix(END))) for role, said in turns]


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What the formatted conversations hold, read back from their text and loss mask.

    ``formatted`` comes from ``format_conversations``, whose tasks give out the parts of a
    conversation one after the other; digests are carried along from part to part.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, done = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if current is None or row["part"] == 0:
                    done += [current] if current else []
                    current = [row["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                turns = parse_turns(row["text"])
                learned = [unescaped(row["text"][x["start"] : x["end"]]) for x in row["loss"]]
                current[1] += len(turns)
                current[2].update("".join(f"{role}\n{said}\n" for role, said in turns).encode())
                current[3] += sum(map(len, learned))
                current[4].update("".join(learned).encode())
                current[5] += len(row["text"])
            yield _digest_batch(done, batch.schema.field("conv_id").type)
            done = []
        if current:
            yield _digest_batch([current], batch.schema.field("conv_id").type)

    kind = formatted.schema["conv_id"].dataType.simpleString()
    columns = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    return formatted.mapInArrow(task, f"conv_id {kind}, {columns}")


def _digest_batch(done: list, id_type: pa.DataType) -> pa.RecordBatch:
    columns = list(zip(*done)) or [()] * 6
    hexed = lambda k: pa.array([h.hexdigest() for h in columns[k]], pa.string())
    whole = lambda k: pa.array(columns[k], pa.int64())
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[0], id_type), whole(1), hexed(2), whole(3), hexed(4), whole(5)], names=names
    )
