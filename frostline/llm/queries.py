"""The training-data operators over stored tables: each takes a session and the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from frostline.llm import (
    backoff_lm,
    collocations,
    decontaminate,
    language_id,
    near_duplicates,
    page_text,
    quality_rules,
    secret_scan,
    source_mixing,
    token_rollups,
    url_rules,
)
from frostline.llm.common import read_table


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents the quality rules keep, with their measures."""
    return quality_rules.document_verdicts(read_table(spark, folder, "documents"))


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return page_text.page_texts(read_table(spark, folder, "pages"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items, and which."""
    return decontaminate.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents to train on in which order so that sources have their target weights."""
    return source_mixing.mixture_manifest(read_table(spark, folder, "documents"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document."""
    return language_id.document_languages(read_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How probable every document is under a model of the corpus."""
    return backoff_lm.document_scores(read_table(spark, folder, "documents"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds secrets, encoded ones included."""
    return secret_scan.secret_report(read_table(spark, folder, "documents"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates of every document, and which one to keep."""
    return near_duplicates.document_classes(read_table(spark, folder, "documents"))


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens per source and language; the vocabulary comes from the folder TOKENIZER_DIR."""
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return token_rollups.document_token_totals(read_table(spark, folder, "documents"), rank_file)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages the site rules allow by their URLs."""
    return url_rules.page_verdicts(read_table(spark, folder, "pages"))


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together."""
    return collocations.top_phrases(read_table(spark, folder, "documents"))
