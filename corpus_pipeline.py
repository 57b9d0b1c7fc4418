"""Turn crawled documents into packed training sequences, stage by stage.

1. ``language``: documents whose language cannot be told are dropped.
2. ``near_duplicates``: one document of each near-duplicate group stays.
3. ``decontamination``: documents that hold a benchmark item are dropped.
4. ``secrets``: secrets are masked; every document stays.
5. ``packing``: the documents are tokenised and packed into sequences.

Each stage takes (spark, docs, data_dir), works on all its predecessor kept and
returns a DataFrame.  All but the last return the columns of ``documents``.
Between stages the documents are written as Parquet and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlogkit.llm import decontamination, jaccard_join, language_id, packing, secret_scan
from adlogkit.session import stage
from adlogkit.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    models = language_id.train(docs.where(~language_id.held_out()))
    return language_id.keep_identified(docs, models)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return jaccard_join.keep_representatives(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return decontamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark", "item_id", "text"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return secret_scan.mask_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return packing.pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the last one's rows."""
    docs = read_table(spark, data_dir, "documents")
    for name, apply in STAGES[:-1]:
        docs = stage(apply(spark, docs, data_dir), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, data_dir)
