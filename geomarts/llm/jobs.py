"""The operators over the tables of a folder, each as a function of (spark, folder)."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.llm import boilerplate, cover_tree, decontamination, language, mixing, simhash, toxicity, warc
from geomarts.llm import collocations as phrases
from geomarts.llm import repeated_bytes as byte_repeats
from geomarts.llm import repeated_passages as passage_repeats
from geomarts.session import work_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(parts: int) -> Column:
    """Which of ``parts`` folds a document belongs to, by the checksum of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the words inside passages of ten words that also stand in a benchmark item."""
    found = decontamination.benchmark_matches(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its SimHash fingerprint and the group of near-duplicates it belongs to."""
    groups = simhash.near_duplicates(_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learnt from two thirds of the documents; the rest is held out."""
    docs = _table(spark, folder, "documents")
    samples = language.language_samples(docs.where(_fold(3) != 1))
    found = language.identify_language(docs, samples)
    return found.select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score", "accepted")


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how much is left without the 100-byte strings that occur earlier in the corpus."""
    found = byte_repeats.without_repeated_bytes(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how much is left without passages of 13 words and more from earlier documents."""
    found = passage_repeats.without_repeated_passages(_table(spark, folder, "documents"))
    kept = F.sha2(F.col("text").cast("binary"), 256)
    return found.select("doc_id", "n_words", "n_removed", kept.alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of each document, learnt from the labels of four fifths of the documents; the rest is held out."""
    docs = _table(spark, folder, "documents")
    model = toxicity.train_toxicity(docs, _table(spark, folder, "labels").where(_fold(5) != 0))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def site_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without the lines that their source repeats on many of its pages."""
    return boilerplate.without_boilerplate(_table(spark, folder, "documents"))


MAX_LABELLED = 20_000

# Shares of the training mix: by language, and hardly any text of low quality.
TARGET_SHARES = {"en": 0.54, "de": 0.17, "fr": 0.16, "es": 0.12, "low quality": 0.01}


def labelled_domains(docs: DataFrame, labels: DataFrame, limit: int = MAX_LABELLED) -> DataFrame:
    """Texts of at most ``limit`` labelled documents, chosen by a hash of their ids, with their domain.

    The domain is the language, or ``low quality``.  The bound keeps the chosen ids small enough to
    broadcast, so documents are read in place at any size.
    """
    graded = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = graded.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    domain = F.when(F.col("quality") == 0, "low quality").otherwise(F.col("lang"))
    return docs.join(F.broadcast(chosen), "doc_id").select("text", domain.alias("domain"))


def target_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The documents with the rates that bring the corpus to its target shares."""
    docs = _table(spark, folder, "documents")
    return mixing.mix_to_targets(docs, labelled_domains(docs, _table(spark, folder, "labels")), TARGET_SHARES)


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per embedding, its links to near-duplicates of the same label and the group it belongs to."""
    return cover_tree.near_duplicate_vectors(_table(spark, folder, "embeddings"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language, for tokenizers, glossaries and search."""
    return phrases.collocations(_table(spark, folder, "documents"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Store the pages as WARC files, read the files back and report for each page how it is stored.

    The size and digest of a repeated page are those of the page it refers to.
    """
    path = work_dir(spark, "warc")
    warc.write_warc(_table(spark, folder, "pages"), path, datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"))
    page = lambda c: F.regexp_extract(c, r"(\d+)>$", 1).cast("long")
    records = warc.read_warc(spark, path).select(
        page("record_id").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )
    records = records.checkpoint()
    stored = records.where("refers_to IS NULL")
    again = records.where("refers_to IS NOT NULL").select("page_id", "record_type", "refers_to")
    originals = stored.select(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest")
    originals = originals.join(again.select("refers_to").distinct(), "refers_to", "left_semi")
    return stored.unionByName(again.join(originals, "refers_to"))
