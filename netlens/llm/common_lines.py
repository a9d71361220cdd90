"""Quality rules for documents, and lines that a host repeats across its documents.

Menus, footers and notices stand on many pages of a host. Their lines are
found by counting, per host, the distinct documents that hold a line; lines
above the limits go, and a document that loses most of its words with them had
nothing of its own to say.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netlens.llm.tables import stored

SPACES = r"[\x20\x09-\x0D]+"


def normal_line(line: Column) -> Column:
    """A hash of the line without regard to letter case, digits and white space at its ends."""
    return F.xxhash64(F.regexp_replace(F.lower(F.trim(line)), "[0-9]+", "0"))


def _repeated_words(text_words: str) -> str:
    """SQL for the number of words that lie in a five-word window which the text holds twice or more."""
    return f"""
        aggregate(
            sort_array(transform(
                filter({text_words}, (p, k) -> p.h = get({text_words}, k - 1).h or p.h = get({text_words}, k + 1).h),
                p -> p.i)),
            named_struct('n', 0L, 'last', -5),
            (s, i) -> named_struct('n', s.n + least(5, i - s.last), 'last', i),
            s -> s.n)"""


def rule_counts(docs: DataFrame) -> DataFrame:
    """What the rules count in each of ``docs`` (doc_id, text, source), and its lines as hash and number of words."""
    rows = docs.select("doc_id", "source", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("words", F.array_remove(F.split("text", SPACES), ""))
    rows = rows.withColumn("lines", F.filter(F.transform(F.split("text", "\n"), lambda x: F.struct(
        x.alias("line"), F.regexp_count(x, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))), lambda x: x["words"] > 0))
    rows = rows.select(
        "doc_id", "source", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.transform("lines", lambda x: F.xxhash64(x["line"])).alias("exact"),
        F.transform("lines", lambda x: F.struct(normal_line(x["line"]).alias("line"), x["words"].alias("words"))).alias("lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    rows = rows.withColumn("windows", F.expr("""
        if(size(hashes) < 5, array(), transform(sequence(0, size(hashes) - 5), i -> xxhash64(
            get(hashes, i), get(hashes, i + 1), get(hashes, i + 2), get(hashes, i + 3), get(hashes, i + 4))))""").cast("array<long>"))
    rows = rows.withColumn("placed", F.expr("""
        if(size(array_distinct(windows)) = size(windows), null, sort_array(transform(windows, (h, i) -> named_struct('h', h, 'i', i))))"""))
    return rows.select(
        "doc_id", "source", "n_words", "word_chars", "n_symbols",
        (F.size("exact") - F.size(F.array_distinct("exact"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.expr(_repeated_words("placed")), F.lit(0)).cast("long").alias("n_repeat_words"), "lines")


def common_lines(counted: DataFrame, least: int = 3, share: float = 0.02) -> DataFrame:
    """Lines that stand in more than ``share`` of a source's documents, whatever its size.

    They must stand in more than ``least`` documents too, so that a text with
    a copy or two is not taken for a footer where a source has few documents.
    """
    sizes = counted.groupBy("source").agg(F.count("*").alias("docs"))
    lines = counted.select("source", F.explode(F.array_distinct(F.col("lines.line"))).alias("line"))
    found = lines.groupBy("source", "line").agg(F.count("*").alias("n")).where(F.col("n") > least)
    same = found["source"].eqNullSafe(sizes["source"])
    return found.join(sizes, same).where(F.col("n") > share * F.col("docs")).select(found["source"], "line")


def judge(docs: DataFrame, least: int = 3, share: float = 0.02, own_words: int = 10, own_share: float = 0.3) -> DataFrame:
    """Counts and verdict for each of ``docs`` (doc_id, text, source).

    Returns doc_id, n_words, word_chars (code points in words), n_symbols,
    n_dup_lines (lines equal to an earlier one), n_repeat_words (words in
    five-word windows found twice or more), base_failed, common_words (words
    in common lines) and kept. A document fails the base rules with under 10
    words or over 20 % repeated words. Otherwise it goes if common lines
    leave it under ``own_words`` words or under ``own_share`` of its words.

    Null text counts as empty. Null sources are one host. Rows that repeat a
    doc_id are judged on the sum of their common words, so doc_id should be
    unique. Other columns are ignored.
    """
    counted = stored(rule_counts(docs), "line-counts")
    common = stored(common_lines(counted, least, share), "common-lines")
    lines = counted.select("doc_id", "source", F.explode("lines").alias("x")).select("doc_id", "source", "x.*")
    lost = (lines.join(common, (lines["line"] == common["line"]) & lines["source"].eqNullSafe(common["source"]))
            .groupBy("doc_id").agg(F.sum("words").alias("common_words")))
    own = F.col("n_words") - F.col("common_words")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    depleted = (F.col("common_words") > 0) & ((own < own_words) | (own < own_share * F.col("n_words")))
    return (counted.drop("lines", "source").join(lost, "doc_id", "left").fillna(0, ["common_words"])
            .withColumn("base_failed", failed).withColumn("kept", ~failed & ~depleted))


def without_common_lines(docs: DataFrame, least: int = 3, share: float = 0.02) -> DataFrame:
    """``docs`` with the common lines of their source taken out of text; all columns stay."""
    common = common_lines(rule_counts(docs), least, share).groupBy("source").agg(F.collect_set("line").alias("_common"))
    joined = docs.join(common.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")), "left")
    kept = F.filter(F.split("text", "\n"), lambda x: ~F.array_contains("_common", normal_line(x)))
    return joined.withColumn("text", F.when(F.col("_common").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))).select(docs.columns)
