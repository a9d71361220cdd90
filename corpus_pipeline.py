"""From raw documents to training tokens: filter, de-duplicate, mix, encode.

Each stage takes the documents that the stage before kept, and writes what it
keeps to the shared folder for the next one. Stages take any further columns
along, whatever their names, up to the last one. An empty table stays empty.
Rows without a doc_id can't be told apart, so the first stages drop them; rows
that repeat a doc_id count as one document and stay or go together. Null and
empty texts hold no word, so the quality classifier rejects them; the later
stages would pass them on unchanged, except that the mix takes nothing of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netlens.llm.importance import resample
from netlens.llm.near_duplicates import near_duplicates
from netlens.llm.source_mix import mix, whole_draws
from netlens.llm.suffix_dedup import remove_repeats
from netlens.llm.tables import read, stored
from netlens.llm.word_encoding import encode


#: In UTF-8 read byte by byte: a whole character of several bytes, which stays, or a byte left over from one.
PART_OF_CHARACTER = r"((?:[\xC2-\xDF]|[\xE0-\xEF][\x80-\xBF]|[\xF0-\xF4][\x80-\xBF]{2})[\x80-\xBF])|[\x80-\xFF]"


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that read like those labelled good."""
    chosen = resample(docs, read(spark, sf_dir, "labels")).where("kept").select("doc_id")
    return docs.join(chosen, "doc_id", "left_semi")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return docs.join(near_duplicates(docs).where("kept").select("doc_id"), "doc_id", "left_semi")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that stand elsewhere too; those that were nothing else go.

    A cut can fall inside a character of several bytes; the rest of it goes.
    """
    bytes_left = F.regexp_replace(F.decode("kept", "ISO-8859-1"), PART_OF_CHARACTER, "$1")
    cut = remove_repeats(docs).where("n_removed > 0").select(
        "doc_id", F.encode(bytes_left, "ISO-8859-1").cast("string").alias("left_text")).dropDuplicates(["doc_id"])
    text = F.coalesce("cut.left_text", "docs.text")
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return (docs.alias("docs").join(cut.alias("cut"), "doc_id", "left").where("cut.left_text is null or cut.left_text <> ''")
            .select(*(new[c].alias(c) if c in new else F.col(f"docs.`{c}`") for c in docs.columns)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, to the nearest whole number, shard by shard and shuffled within each."""
    mixed = docs.alias("docs").join(whole_draws(mix(docs)).alias("draws"), "doc_id")
    shuffled = mixed.repartition("draws.shard", F.pmod("draws.place", F.lit(1024))).sortWithinPartitions("draws.shard", "draws.place")
    return shuffled.select(*(F.col(f"docs.`{c}`") for c in docs.columns))


def encode_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with the text they decode to."""
    return encode(docs).select(
        "doc_id", F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"), "ids", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("token ids", encode_text),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, one after another, over the documents under ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
