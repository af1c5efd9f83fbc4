"""From raw documents to a training mixture, in five stages.

Every stage takes ``(spark, docs, source_dir)`` and returns the documents that
it keeps. ``run`` writes each result to the shared checkpoint folder and reads
it again, so a stage never computes an earlier one anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundspark.llm.decontaminate import drop_contaminated
from fundspark.llm.mixing import take_mixture
from fundspark.llm.repeated_text import without_repeats
from fundspark.llm.simhash_groups import one_of_each_group
from fundspark.llm.toxicity import drop_toxic, fit_toxicity
from fundspark.session import reliable_checkpoint

# Passages of so many bytes or words stay in no two places. Fifty words have about
# 250 bytes; the bytes also find passages in scripts without spaces.
REPEATED_BYTES = 250
REPEATED_WORDS = 51


def reject_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that a model learned from the labels calls toxic."""
    return drop_toxic(docs, fit_toxicity(docs, spark.read.parquet(f"{source_dir}/labels.parquet")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return one_of_each_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut long passages that documents share."""
    return without_repeats(docs, REPEATED_BYTES, REPEATED_WORDS)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold passages of benchmark items."""
    return drop_contaminated(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Take documents so often that every source has its share of the words."""
    return take_mixture(docs)


STAGES = [
    ("toxicity", reject_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mixture", mix_to_targets),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The training mixture made from all documents of ``source_dir``."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = reliable_checkpoint(stage(spark, docs, source_dir))
    return docs
