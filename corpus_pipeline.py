"""From raw documents to a weighted training corpus, one written stage after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.llm import boilerplate, decontamination, mixing, simhash, toxicity
from geomarts.llm.jobs import TARGET_SHARES, labelled_domains
from geomarts.session import work_dir


def toxic_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier, trained on the labels, does not reject."""
    model = toxicity.train_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return toxicity.without_toxic(docs, model)


def site_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that their source repeats on many pages."""
    cleaned = boilerplate.without_boilerplate(docs)
    length = F.when(F.col("n_lines_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", length).select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.without_near_duplicates(docs, shingle_words=3, max_bits=2)


def benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.without_benchmark(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def target_rates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with the rates that bring the corpus to its target shares."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return mixing.mix_to_targets(docs, labelled_domains(docs, labels), TARGET_SHARES)


STAGES = [
    ("toxicity", toxic_documents),
    ("line dedup", site_lines),
    ("near-duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_passages),
    ("mixing", target_rates),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; each is written to the shared working folder and read by the next."""
    root = work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
