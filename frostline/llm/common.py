"""Helpers shared by the training-data operators.

A *word* is a run of characters other than space, tab, line feed, vertical
tab, form feed and carriage return. ``bytes.split()`` uses exactly this white
space, and ``bytes.lower()`` lowers exactly A-Z, so ``words_of`` needs no
regular expression.
"""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.session import checkpoint_root, scratch_path

#: White space between words, as a Java character class.
SPACE_CLASS = r"[\x20\x09-\x0D]"

#: Tables of at most this many rows may be broadcast; larger ones are joined by a shuffle.
BROADCAST_ROWS = 20_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` under ``folder``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def words_of(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8 bytes, with A-Z in lower case; none for a missing text."""
    return text.encode("utf-8", "replace").lower().split() if text else []


def past_columns(docs: DataFrame, used: tuple[str, ...], operate: Callable[[DataFrame], DataFrame], added: str | None = None) -> DataFrame:
    """The rows that ``operate`` makes of the columns ``used``, with all columns of ``docs`` as they were.

    The other columns go past it in one struct, so their names can't clash with its own. What it adds is left out, unless
    ``added`` is given: then it follows, with this prefix where ``docs`` has a column of that name.
    """
    others = [c for c in docs.columns if c not in used]
    kept = [c for c in docs.columns if c in used]
    carried = F.struct(F.lit(0).alias("_"), *(docs[f"`{c}`"].alias(f"c{i}") for i, c in enumerate(others)))
    out = operate(docs.select(*kept, carried.alias("_carried")))
    back = [F.col(c) if c in used else F.col(f"_carried.c{others.index(c)}").alias(c) for c in docs.columns]
    new = [c for c in out.columns if c not in (*kept, "_carried")] if added is not None else []
    return out.select(*back, *(F.col(c).alias(f"{added}{c}" if c in docs.columns else c) for c in new))


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once into the session's shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as a Parquet table in the shared checkpoint folder, and read back.

    Unlike a checkpoint it is compressed, and later steps read only the
    columns that they use.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` computed once, with a broadcast hint only when it has at most ``rows`` rows."""
    df = checkpointed(df)
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def fold_of(key: Column, folds: int) -> Column:
    """The fold of a row: the CRC-32 of its key's text, modulo ``folds``; -1 without a key."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds, F.lit(-1))


def mixed(h: np.ndarray) -> np.ndarray:
    """64-bit hashes stirred so that every bit depends on every other (the splitmix64 finaliser)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))
