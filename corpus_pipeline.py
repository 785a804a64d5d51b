"""From raw documents to a training mixture, in stages.

Each stage is a function of the session, the documents the stage before left
and the data folder, which holds the tables ``labels`` and ``benchmark``.  Its
result is written as Parquet before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fxledger.config import new_run_dir
from fxledger.llm import decontamination, mixing, personal_data, simhash, toxicity
from fxledger.llm.texts import documents
from fxledger.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose texts the toxicity models do not reject."""
    labelled = toxicity.labelled_documents(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.without_toxic(docs, toxicity.fit(labelled))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-copies."""
    return simhash.without_near_copies(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without passages of the evaluation items."""
    return decontamination.without_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts with personal data replaced by its kind."""
    return personal_data.without_personal_data(docs)


def set_mixing_rates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the rate at which the mixture uses them, in ``mix_rate``."""
    return mixing.mixture(docs, mixing.domains(read_table(spark, sf_dir, "labels")))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("decontamination", cut_benchmark_passages),
    ("personal_data", redact_personal_data),
    ("mixing", set_mixing_rates),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        path = new_run_dir(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
