"""The corpus pipeline: from raw documents to packed training sequences.

Each stage is a function of (session, documents, folder of the tables) and works on all
that the stage before it kept.  :func:`run` writes every stage's result as Parquet to
the shared folder of ``spark.checkpoint.dir`` and reads it back, so a lost executor
costs at most one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from crashlens.llm.compression import keep_good_documents
from crashlens.llm.mixing import mix_sources
from crashlens.llm.near_copies import one_of_each_group
from crashlens.llm.packing import VOCABULARY, pack_documents
from crashlens.llm.site_lines import drop_boilerplate
from crashlens.llm.tables import read_table, written


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that are too short, repetitive or incompressible."""
    return keep_good_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out the lines that a source repeats on many of its documents."""
    return drop_boilerplate(docs, "source")


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of exact and near copies."""
    return one_of_each_group(docs)


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents until every source has its share of words."""
    return mix_sources(docs)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' token ids into training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("source_mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of ``folder``; returns the packed pieces."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name)
    return docs
