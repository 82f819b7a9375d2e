"""The corpus operators, each applied to its whole table in a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm import (bpe, decontamination, near_duplicates as near, quality, ranked_search, secrets,
                          sharding, token_files as files, toxicity, warc)
from flowlens.session import run_folder
from flowlens.sources.tables import read_table

SHARDS = 24


def tokenizer_file() -> str:
    """The word-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def byte_tokenizer_file() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold items of ``benchmark``."""
    return decontamination.find_leaks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents``."""
    return near.near_duplicates(read_table(spark, sf_dir, "documents"))


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text counts of ``documents`` and whether the quality rules keep them."""
    return quality.quality_report(read_table(spark, sf_dir, "documents"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of ``documents``, learned from the labels of those that aren't held out."""
    docs = read_table(spark, sf_dir, "documents")
    return toxicity.score_documents(docs, toxicity.train(docs, read_table(spark, sf_dir, "labels")))


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of the tokens of ``documents`` and of the text decoded from them."""
    return bpe.round_trip_digests(read_table(spark, sf_dir, "documents"), tokenizer_file())


def shuffled_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard and slot of each of ``documents`` in a reproducible shuffle."""
    return sharding.shuffled_shards(read_table(spark, sf_dir, "documents"), SHARDS)


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in the texts of ``documents``."""
    return secrets.find_secrets(read_table(spark, sf_dir, "documents"))


def page_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write ``pages`` to WARC archives and list the records read back from them."""
    folder = run_folder(spark, "warc")
    manifest = warc.write_archives(read_table(spark, sf_dir, "pages"), folder)
    return warc.read_archives(manifest, folder, ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the token ids of ``documents`` to binary files and look each document up in them."""
    docs = read_table(spark, sf_dir, "documents")
    written = files.write_token_files(docs, byte_tokenizer_file(), run_folder(spark, "token-files"))
    return files.read_token_files(written, docs.select("doc_id").distinct()).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def best_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that match each item of ``benchmark`` best."""
    return ranked_search.rank_documents(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
