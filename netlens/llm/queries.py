"""Each corpus operator over its whole table, with the settings used in production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netlens.llm import common_lines, filter_audit, hilbert_shards, importance, license_scan, near_duplicates, nearest
from netlens.llm import ranked_search, source_mix, suffix_dedup, token_files, url_filter, word_encoding
from netlens.llm.tables import read

#: Hosts and beginnings of paths that are settled without looking at an address's words.
URL_RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every 20th one."""
    return nearest.nearest(read(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def good_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which documents importance resampling towards the good ones takes."""
    return importance.resample(read(spark, root, "documents"), read(spark, root, "labels"))


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rule counts and verdict of every document, with its source as host."""
    return common_lines.judge(read(spark, root, "documents"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return word_encoding.encode(read(spark, root, "documents")).select(
        "doc_id", F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix of all sources takes of every document."""
    return source_mix.mix(read(spark, root, "documents"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that stand elsewhere."""
    return suffix_dedup.remove_repeats(read(spark, root, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_duplicates.near_duplicates(read(spark, root, "documents"), size=2)


def token_file_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place and checksum, read back from the token files written here."""
    path = token_files.new_folder(spark, "tokens")
    token_files.write_tokens(read(spark, root, "documents"), path)
    return token_files.read_tokens(spark, path)


def licensed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return license_scan.scan(read(spark, root, "documents")).drop("passages")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard, by source, language and length, with equally many rows in each of eight."""
    text = F.coalesce("text", F.lit(""))
    docs = read(spark, root, "documents").select(
        "doc_id", "source", "lang", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    by = {"by_source": F.col("source"), "by_language": F.col("lang"), "by_length": F.floor(4 * F.log2("size"))}
    return hilbert_shards.shard(docs, by).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "curve")


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranked_search.search(read(spark, root, "documents"), read(spark, root, "benchmark"))


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Which pages may be used, by their address alone."""
    return url_filter.judge_urls(read(spark, root, "pages"), URL_RULES)


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five quality filters remove from each language, in every order."""
    return filter_audit.audit(read(spark, root, "documents"), read(spark, root, "labels"))
