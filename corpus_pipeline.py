"""From raw documents to a training mix, one stage after the other.

Each stage takes the documents that its predecessor kept and returns what it
keeps.  ``run`` writes every stage as a table, so a failed run loses one stage at
most and each stage plans with known sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelens.llm.decontamination import drop_contaminated
from carelens.llm.line_dedup import drop_frequent_lines
from carelens.llm.near_duplicates import keep_one_of_each
from carelens.llm.quality_rules import keep_good
from carelens.llm.source_mix import emit_mix
from carelens.llm.store import input_table, saved, ship_package


def quality(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Documents that break a quality rule go."""
    ship_package(spark)
    return keep_good(docs)


def lines(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Lines that many documents share go."""
    return drop_frequent_lines(docs)


def near_copies(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """One document of each group of near copies stays."""
    return keep_one_of_each(docs)


def benchmark(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Documents that hold a benchmark passage go."""
    return drop_contaminated(docs, input_table(spark, path, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Documents are repeated or left out until each source has its weight."""
    return emit_mix(docs)


STAGES = [
    ("quality rules", quality),
    ("line dedup", lines),
    ("near duplicates", near_copies),
    ("benchmark decontamination", benchmark),
    ("source mix", mix),
]


def run(spark: SparkSession, path: str) -> DataFrame:
    docs = input_table(spark, path, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, path), name.replace(" ", "_"))
    return docs
