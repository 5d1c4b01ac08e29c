"""The operators applied to a folder of Parquet tables, with production settings.

Every function takes (spark, folder) and returns the operator's whole result, with checksums in
place of long texts and token arrays where those only prove what was done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradedq.llm.exact_dedup import content, exact_duplicates
from tradedq.llm.language import identify_language
from tradedq.llm.lexical_search import rank_documents
from tradedq.llm.licenses import scan_licenses
from tradedq.llm.line_dedup import dedup_lines
from tradedq.llm.mixing import mix_sources
from tradedq.llm.packing import pack_sequences
from tradedq.llm.prefix_counts import count_prefixes
from tradedq.llm.quality import judge_quality
from tradedq.llm.simhash import near_duplicates
from tradedq.llm.token_files import read_token_files, write_token_files
from tradedq.llm.tokens import tokenizer_file
from tradedq.llm.url_reputation import filter_urls

TOKEN_LIMIT = 4096


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule statistics of every document and whether it is kept."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    judged = judge_quality(docs, table(spark, folder, "labels"))
    first = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select("doc_id", *[f"judged.{c}" for c in first], "judged.path_length")


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the lines that stay in it."""
    return dedup_lines(table(spark, folder, "documents").select("doc_id", "text"))


def packing(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences."""
    return pack_sequences(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json")).drop("ids")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every license notice in the documents."""
    return scan_licenses(table(spark, folder, "documents"))


def url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's url; a page labelled low quality or toxic counts as bad."""
    bad = F.coalesce(F.col("quality") == 0, F.lit(False)) | F.coalesce(F.col("toxic") == 1, F.lit(False))
    known = F.col("quality").isNotNull() | F.col("toxic").isNotNull()
    outcomes = table(spark, folder, "labels").where(known).select(F.col("doc_id").alias("page_id"), bad.alias("bad"))
    return filter_urls(table(spark, folder, "pages"), outcomes)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from every document."""
    mixed = mix_sources(table(spark, folder, "documents").select("doc_id", "source", "text"))
    return mixed.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The group of identical texts that every document belongs to."""
    docs = table(spark, folder, "documents").withColumn("text_sha256", F.sha2(content("text"), 256))
    found = exact_duplicates(docs, keep=["text_sha256"])
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def simhash_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicates(table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' tokens to compressed files, then report what the files hold."""
    files, frequencies = write_token_files(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return read_token_files(files, frequencies).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Size in bytes and tokens of every document, and whether it exceeds the limit."""
    counted = count_prefixes(table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def predicted_language(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; a quarter of them is held out from training."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    found = identify_language(docs, docs.where(~F.col("held_out")))
    return found.select("doc_id", "held_out", F.col("language.lang").alias("lang_pred"), "language.score")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    return rank_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
