"""Token counts kept up to date by signed changes.

Totals per source, language and tokenizer version are additive. A batch of changes carries a sign per row: +1 for
an inserted document, -1 for a deleted one, and both (old row, new row) for a revised one or for a new tokenizer version. Its sums
are written as one small table, and the totals are the sum over all committed batches; documents are never counted again.

A batch is committed by creating a marker file that must not exist yet. The marker names the folder
that holds the batch's sums, so a batch that is replayed, or written by two jobs at once, counts once, and
a job that dies before its commit leaves the totals as they were.

Defined results: null sources and languages are keys of their own; a null text has no tokens but counts as a document;
an empty batch can be committed; totals of an empty store are empty. Keys whose documents and tokens add up to zero are left out.
"""

from __future__ import annotations

import base64
import re
import uuid
from collections.abc import Iterable, Iterator
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.plans import markers
from frostline.session import scratch_path

KEYS = ("source", "lang", "tokenizer")
SUMS = "source string, lang string, tokenizer string, n_docs bigint, n_tokens bigint"
#: How the byte-pair vocabularies split texts into pieces.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A run of white space is cut after every thousandth character, since the tokenizer can't take very long ones.
_LONG_SPACE = re.compile(r"\s{1000}(?=\s)")


def _parts(text: str) -> Iterator[str]:
    at = 0
    for run in _LONG_SPACE.finditer(text):
        yield text[at : run.end()]
        at = run.end()
    yield text[at:]


@cache
def _encoding(ranks: bytes):
    import tiktoken

    pairs = (line.split() for line in ranks.splitlines() if line)
    merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("counted", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})


def with_token_counts(docs: DataFrame, rank_file: str, text: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens`` under the byte-pair vocabulary in ``rank_file`` (lines of base64 token and rank).

    The file is read where this is called, and sent to the executors.
    """
    with open(rank_file, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(texts: pd.Series) -> pd.Series:
        encode = _encoding(ranks.value).encode_ordinary
        return pd.Series([sum(len(encode(part)) for part in _parts(t)) if t else 0 for t in texts], dtype="int64")

    return docs.withColumn("n_tokens", F.pandas_udf(count, "bigint")(F.col(text)))


class TokenRollup:
    """A folder of committed batches."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def commit(self, batch_id: str, changes: DataFrame) -> bool:
        """Add a batch of ``changes`` (the keys, ``n_tokens`` and ``sign``); False if it was committed before."""
        if not re.fullmatch(r"\w[\w.-]*", batch_id):
            raise ValueError(f"batch ids are made of letters, digits, dots, dashes and underscores: {batch_id!r}")
        marker = f"{self.folder}/commits/{batch_id}"
        if markers.exists(self.spark, marker):
            return False
        attempt = uuid.uuid4().hex
        sums = changes.groupBy(*KEYS).agg(
            F.sum(F.col("sign").cast("long")).alias("n_docs"), F.sum(F.col("sign") * F.col("n_tokens")).alias("n_tokens")
        )
        sums.write.parquet(f"{self.folder}/sums/attempt={attempt}")
        return markers.create_once(self.spark, marker, attempt)

    def totals(self) -> DataFrame:
        """Documents and tokens per source, language and tokenizer over all committed batches."""
        if not markers.exists(self.spark, f"{self.folder}/commits"):
            return self.spark.createDataFrame([], SUMS)
        committed = self.spark.read.text(f"{self.folder}/commits").withColumnRenamed("value", "attempt")
        sums = self.spark.read.schema(f"{SUMS}, attempt string").parquet(f"{self.folder}/sums")
        total = sums.join(committed, "attempt", "left_semi").groupBy(*KEYS)
        total = total.agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
        return total.where("n_docs != 0 OR n_tokens != 0")


def inserted(docs: DataFrame, rank_file: str, tokenizer: str) -> DataFrame:
    """Changes that add every document of ``docs`` as counted by the tokenizer version ``tokenizer``."""
    counted = with_token_counts(docs.select("source", "lang", "text"), rank_file)
    return counted.select("source", "lang", F.lit(tokenizer).alias("tokenizer"), "n_tokens", F.lit(1).alias("sign"))


def revised(old: DataFrame, new: DataFrame, rank_file: str, tokenizer: str) -> DataFrame:
    """Changes that put the documents ``new`` in the place of ``old``; with an empty ``new`` they are deletes.

    Only documents that were changed are needed. Rows that are in both cancel out before any token is counted. Equal
    rows become one change, whose sign says how many came (above zero) or went.
    """
    keys = ("source", "lang", "text")
    both = old.select(*keys, F.lit(-1).alias("sign")).unionByName(new.select(*keys, F.lit(1).alias("sign")))
    left = both.groupBy(*keys).agg(F.sum("sign").alias("sign")).where("sign != 0")
    return with_token_counts(left, rank_file).select("source", "lang", F.lit(tokenizer).alias("tokenizer"), "n_tokens", "sign")


def batch_totals(spark: SparkSession, batches: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    """The totals of a new rollup to which ``batches`` (id and changes) were committed in order; repeated ids count once."""
    rollup = TokenRollup(spark, scratch_path(spark, "token-rollup"))
    for batch_id, changes in batches:
        rollup.commit(batch_id, changes)
    return rollup.totals()


def document_token_totals(docs: DataFrame, rank_file: str, tokenizer: str = "byte-bpe-50k") -> DataFrame:
    """The totals of a new rollup into which every document was inserted."""
    return batch_totals(docs.sparkSession, [("all-documents", inserted(docs, rank_file, tokenizer))])
