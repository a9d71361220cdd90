"""Finding licence notices in documents by diagonal voting.

Every three-word gram of a document votes for the places where a notice holds
the same gram. Votes of one passage share the difference of both positions,
their diagonal; a word added or left out moves the rest of the passage to a
neighbouring diagonal. Diagonals are joined with their neighbours. Where enough
of the notice's grams stand in such a passage, its words are compared with the
notice's, and it must have the words that tell the licence from its relatives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netlens.llm.tables import stored

#: Exact phrases, whose every occurrence counts.
PHRASES = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}
#: The usual wording of notices, which may be changed or cut in part.
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files to deal in the software without restriction"),
    ("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("gpl-3", "licensed under the gnu general public license version 3"),
    ("gpl-3", "under the terms of the gnu general public license as published by the free software foundation either version 3 of the license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that "
            "the following conditions are met"),
    ("gpl-2", "licensed under the gnu general public license version 2"),
    ("gpl-2", "under the terms of the gnu general public license as published by the free software foundation either version 2 of the license"),
    ("lgpl", "licensed under the gnu lesser general public license version 3"),
    ("lgpl", "under the terms of the gnu lesser general public license as published by the free software foundation either version 3 of the license"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license"),
    ("all-rights-reserved", "all rights reserved"),
]
#: By label, a pattern for what a passage must say, since related licences share most of their notices' words.
#: A licence that is both noncommercial and sharealike counts as noncommercial, as in the phrase "cc by nc sa".
TELLING = {
    "gpl-3": r"\b(version |v)?3 (0 )?of the gnu general public license\b|"
             r"\bgnu general public license (\D*(version |v))?(2 (0 )?or (version |v)?)?3\b",
    "gpl-2": r"\b(version |v)?2 (0 )?(only )?of the gnu general public license\b|\bgnu general public license \D*(version |v)?2\b",
    "lgpl": r"\bgnu (lesser|library) general public license\b",
    "mpl-2": r"\bmozilla public license (version |v )?2\b",
    "cc-by": r"\bcommons attribution (\d|international|unported|license)",
    "cc-by-nc": r"\battribution non ?commercial\b",
    "cc-by-sa": r"\battribution share ?alike\b",
}
_GRAM = "xxhash64(get(words, i), get(words, i + 1), get(words, i + 2))"


def _words(text: str) -> str:
    """SQL for a text's words with A-Z in lower case.

    lower() alone would also make ASCII letters of two other signs, the
    Kelvin sign and the dotted capital I.
    """
    plain = f"lower(translate({text}, 'Kİ', 'ĸı'))"
    return rf"array_remove(split({plain}, r'[\x00-\x2F\x3A-\x60\x7B-\x7F]+'), '')"


def _grams(rows: DataFrame, *keep: str) -> DataFrame:
    """One row for each three consecutive words of the column words, with position and hash."""
    return (rows.where("size(words) > 2").select(*keep, F.posexplode(F.expr(f"transform(sequence(0, size(words) - 3), i -> {_GRAM})")))
            .toDF(*keep, "at", "gram"))


def templates(spark: SparkSession, phrases: dict[str, str], notices: list[tuple[str, str]], telling: dict[str, str]) -> DataFrame:
    """Phrases and notices, numbered from 0, with their words and the pattern that tells them from others."""
    rows = [(n, label, text, exact, telling.get(label, "")) for n, (label, text, exact) in enumerate(
        [(*x, True) for x in phrases.items()] + [(*x, False) for x in notices])]
    values = spark.createDataFrame(rows, "template int, label string, text string, exact boolean, telling string")
    return values.withColumn("words", F.expr(_words("text"))).withColumn("grams", F.size("words") - 2)


#: How many of the notice's words stand in the passage in the same order: the longest common subsequence, word by word.
_IN_ORDER = """
    aggregate(x.words, array_repeat(0, size(x.notice.words) + 1), (above, w) -> aggregate(
        sequence(1, size(x.notice.words)), array(0), (row, j) -> array_append(row, if(
            w = get(x.notice.words, j - 1), get(above, j - 1) + 1, greatest(get(above, j), get(row, j - 1))))),
        last -> element_at(last, -1))"""


def _verified(coverage: float, shift: int) -> str:
    """SQL for those of ``passages`` whose words, up to ``shift`` past the notice's end, are the notice's."""
    return f"""
        transform(filter(
            transform(passages, p -> named_struct('p', p, 'notice', get(notices, p.template), 'words', slice(
                words, greatest(p.start, 0) + 1, p.last - greatest(p.start, 0) + size(get(notices, p.template).words) + {shift}))),
            x -> x.p.exact or (array_join(x.words, ' ') rlike x.notice.telling
                               and {_IN_ORDER} >= {coverage} * size(x.notice.words))), x -> x.p)"""


def scan(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: list[tuple[str, str]] = NOTICES,
         coverage: float = 0.6, shift: int = 3, telling: dict[str, str] = TELLING) -> DataFrame:
    """Licence labels of each of ``docs`` (doc_id, text).

    Returns doc_id, n_words, n_base (occurrences of phrases), first_word and
    last_word (smallest and largest start of one, from 0, or null),
    base_labels and labels (sorted, comma-joined), score (the best share of a
    template's grams found in one passage, 0 to 1) and passages, an array of
    label, start and share. A notice counts from a share of ``coverage``,
    over diagonals at most ``shift`` apart, if as many of its words stand there
    in order and the pattern in ``telling`` for its label is found. Phrases and notices need three
    words. Null text is empty and has no labels. Every row is judged by itself,
    whether its doc_id is null, repeated or neither. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", text.alias("text"), F.xxhash64("doc_id", text).alias("row"))
    words = F.expr(_words("text"))
    values = templates(docs.sparkSession, phrases, notices, telling)
    known = _grams(values, "template", "label", "exact", "grams").withColumnRenamed("at", "template_at")
    # The templates are arguments, a few thousand grams at most, so they can go to every task.
    votes = _grams(texts.select("doc_id", "row", words.alias("words")), "doc_id", "row").join(F.broadcast(known), "gram").withColumn("diagonal", F.col("at") - F.col("template_at"))
    place = ["doc_id", "row", "template", "label", "exact", "grams"]
    diagonals = votes.groupBy(*place, "diagonal").agg(F.collect_set("template_at").alias("found"))

    along = Window.partitionBy("doc_id", "row", "template").orderBy("diagonal")
    apart = F.when(F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(along) > shift), 1).otherwise(0)
    passages = (diagonals.withColumn("apart", apart).withColumn("passage", F.sum("apart").over(along))
                .groupBy(*place, "passage").agg(F.min("diagonal").alias("start"), F.max("diagonal").alias("last"),
                     F.flatten(F.collect_list("found")).alias("found"))
                .withColumn("share", F.size(F.array_distinct("found")) / F.col("grams")))
    likely = passages.where(F.when(F.col("exact"), F.col("share") == 1).otherwise(F.col("share") >= coverage))
    likely = stored(likely.groupBy(F.col("doc_id").alias("of"), F.col("row").alias("of_row")).agg(
        F.collect_list(F.struct("template", "label", "exact", "start", "last", "share")).alias("passages")), "licence-passages")

    notices_row = values.agg(F.sort_array(F.collect_list(F.struct("template", "words", "telling"))).alias("notices"))
    found = (texts.join(likely, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("row") == F.col("of_row")), "left").withColumn("words", words)
             .withColumn("passages", F.coalesce("passages", F.expr("array()"))).crossJoin(F.broadcast(notices_row))
             .select("doc_id", F.size("words").cast("long").alias("n_words"),
                     F.expr(_verified(coverage, shift)).alias("found")))
    base = F.filter("found", lambda p: p["exact"])
    starts = F.transform(base, lambda p: p["start"].cast("long"))
    labels = lambda some: F.array_join(F.array_sort(F.array_distinct(F.transform(some, lambda p: p["label"]))), ",")
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(base).alias("base_labels"), labels(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda p: p["share"])), F.lit(0.0)).alias("score"),
        F.transform("found", lambda p: F.struct(p["label"].alias("label"), F.greatest(p["start"], F.lit(0)).alias("start"), p["share"].alias("share"))).alias("passages"))
