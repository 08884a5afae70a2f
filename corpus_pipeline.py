"""From raw documents to a training mixture, in five stages.

    python corpus_pipeline.py FOLDER_WITH_TABLES OUTPUT_FOLDER

Each stage is written as Parquet and read back before the next one, so a lost executor costs a part of
one stage at most. All columns of the documents are carried through, whatever their names.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from frostline.llm import decontaminate, near_duplicates, quality_rules, secret_scan, source_mixing
from frostline.llm.common import past_columns, read_table
from frostline.session import get_session, scratch_path


#: The columns that stages read; the others only come along.
USED = ("doc_id", "text", "lang", "source")


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return past_columns(docs, USED, lambda rows: quality_rules.assess(rows).where("kept"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return past_columns(docs, USED, lambda rows: near_duplicates.with_classes(rows).where("kept"))


def without_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which no benchmark item was found."""
    return past_columns(docs, USED, lambda rows: decontaminate.without_leaks(rows, read_table(spark, sf_dir, "benchmark")))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced in their texts."""
    return past_columns(docs, USED, secret_scan.redact_secrets).selectExpr(
        *(f"CAST(length(text) AS {kind}) AS n_chars" if name == "n_chars" else f"`{name}`" for name, kind in docs.dtypes)
    )


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mixture: one row per draw of a document, with its epoch and position.

    Where documents have columns of these names, the mixture's own begin with ``mixture_``.
    """
    return past_columns(docs, USED, source_mixing.mix_sources, added="mixture_")


STAGES = [
    ("quality rules", good_quality),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_leaks),
    ("secret scan", without_secrets),
    ("source mixing", mixed),
]


def run(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; tables go to ``out`` or the shared checkpoint folder."""
    docs = read_table(spark, sf_dir, "documents")
    out = out or scratch_path(spark, "corpus-pipeline")
    for k, (name, stage) in enumerate(STAGES):
        path = f"{out}/{k}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    arguments = argparse.ArgumentParser(description=__doc__)
    arguments.add_argument("tables")
    arguments.add_argument("out")
    given = arguments.parse_args()
    print(run(get_session(), given.tables, given.out).count(), "draws")
