"""Licences named or quoted in texts, by votes of word pairs on diagonals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabmeter.llm.tables import read_table, row_key, staged

#: Phrases that count wherever their words stand in a row, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Notices that are recognised also with a few words changed, and their labels.
NOTICES = {
    "licensed under the GNU General Public License, version 3": "gpl-3.0",
    "licensed under the GNU General Public License, version 2": "gpl-2.0",
    "licensed under the Apache License, Version 2.0": "apache-2.0",
    "licensed under CC BY-NC 4.0": "cc-by-nc-4.0",
    "licensed under CC BY-SA 4.0": "cc-by-sa-4.0",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files": "mit",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met": "bsd",
}
#: Templates are broadcast, so their words are counted first.
MAX_TEMPLATE_WORDS = 20_000
#: Diagonals so close belong to one occurrence with words added or left out.
DIAGONAL_GAP = 2
MIN_COVERAGE = 0.8


def words_of(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters, with A-Z in lower case.

    Two characters outside ASCII have lower-case forms inside it, and are swapped
    for ones that stay outside.
    """
    kept = F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("K"), F.lit("ĸ")), F.lit("İ"), F.lit("ı"))
    return F.array_remove(F.split(F.lower(kept), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def word_pairs(table: DataFrame, *keys: str) -> DataFrame:
    """Position and hash of every two neighbouring words of ``words``."""
    rest = F.expr("slice(words, 2, size(words))").alias("next")
    return (
        table.where("size(words) > 1").select(*keys, F.posexplode(F.arrays_zip(F.col("words").alias("word"), rest)))
        .where("col.next is not null")
        .select(*keys, F.col("pos"), F.xxhash64("col.word", "col.next").alias("pair"))
    )


def templates(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """Positions of the word pairs of all templates."""
    texts = [(t, label, True) for t, label in phrases.items()] + [(t, label, False) for t, label in notices.items()]
    if sum(len(t) for t, *_ in texts) > 10 * MAX_TEMPLATE_WORDS:
        raise ValueError("the templates are too long to be sent to every task")
    rows = F.array(*[
        F.struct(F.lit(i).alias("template"), F.lit(label).alias("label"), F.lit(exact).alias("exact"), F.lit(t).alias("text"))
        for i, (t, label, exact) in enumerate(texts)
    ])
    table = spark.range(1).select(F.inline(rows)).withColumn("words", words_of(F.col("text")))
    table = table.withColumn("pairs", F.size("words") - 1)
    return word_pairs(table, "template", "label", "exact", "pairs").withColumnRenamed("pos", "at")


def scan_licenses(
    docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Occurrences of licence phrases and notices in whole texts.

    Every pair of neighbouring words is joined to the template positions with the
    same pair.  A match votes for the diagonal ``text position - template
    position``.  A phrase stands where all its pairs vote for one diagonal.  For a
    notice, neighbouring diagonals are merged, and the span is accepted if enough
    different places of the template are covered within about its length.  Single pairs count only
    beside others.

    Returns one row per occurrence: ``doc_id``, ``label``, ``exact`` (a phrase),
    ``first_word``, ``last_word`` and ``coverage`` (0 to 1), and ``accepted``.  Partly covered
    notices are included; null and empty texts have none.  Repeated rows count
    once; different texts need different ``doc_id``, which may be of any type.
    """
    pairs = word_pairs(docs.select("doc_id", words_of(F.col("text")).alias("words")), "doc_id")
    table = F.broadcast(templates(docs.sparkSession, phrases, notices))
    votes = (
        pairs.join(table, "pair")
        .groupBy("doc_id", "template", "label", "exact", "pairs", (F.col("pos") - F.col("at")).alias("diagonal"))
        .agg(F.count_distinct("pos").alias("votes"), F.collect_set("at").alias("covered"),
             F.min("pos").alias("first"), F.max("pos").alias("last"))
        .where("not exact or votes = pairs")
    )
    votes = staged(votes, "license-votes")
    phrase = votes.where("exact").select(
        "doc_id", "label", "exact", F.col("first").alias("first_word"), (F.col("last") + 1).alias("last_word"),
        F.lit(1.0).alias("coverage"),
    )
    along = Window.partitionBy("doc_id", "template").orderBy("diagonal", "first")
    fresh = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > DIAGONAL_GAP, F.lit(True)).cast("int")
    joined = lambda keep: F.struct(
        F.size(F.collect_set(F.when(keep, F.col("at")))).alias("votes"), F.min(F.when(keep, F.col("first"))).alias("first"),
        F.max(F.when(keep, F.col("last"))).alias("last"),
    )
    spans = (
        votes.where("not exact").withColumn("fresh", fresh).withColumn("span", F.sum("fresh").over(along))
        # A pair of the template counts once, however often the text repeats it.
        .withColumn("at", F.explode("covered")).groupBy("doc_id", "template", "label", "exact", "pairs", "span")
        .agg(joined(F.lit(True)).alias("all"), joined(F.col("votes") > 1).alias("strong"))
        # Stray pairs beside a notice must not make it too long.
        .withColumn("best", F.when(F.expr("all.last - all.first < pairs * 1.5"), F.col("all")).otherwise(F.col("strong")))
        .select("doc_id", "label", "exact", "pairs", "best.*")
        .where("votes > 1 and last - first < pairs * 1.5")
    )
    notice = spans.select(
        "doc_id", "label", "exact", F.col("first").alias("first_word"), (F.col("last") + 1).alias("last_word"),
        F.least(F.lit(1.0), F.col("votes") / F.col("pairs")).alias("coverage"),
    )
    return phrase.union(notice).withColumn("accepted", F.col("exact") | (F.col("coverage") >= min_coverage))


def license_summary(docs: DataFrame) -> DataFrame:
    """Licence phrases and labels of every text.

    Returns per document: ``n_words``; ``n_base``, ``first_word`` and
    ``last_word`` (number of phrase places, smallest and largest start, else
    null); ``base_labels`` and ``labels`` (phrases alone, and with notices;
    distinct, sorted, comma-joined, empty if none); and ``score``, the best
    coverage of any template.  Every row is read by itself, also where ``doc_id``
    is null or repeats.
    """
    docs = docs.select(row_key().alias("doc_id"), "text")
    found = scan_licenses(docs)
    joined = lambda keep: F.array_join(F.array_sort(F.collect_set(F.when(F.expr(keep), F.col("label")))), ",")
    per_doc = found.groupBy("doc_id").agg(
        F.count_if("exact").alias("n_base"),
        F.min(F.when(F.col("exact"), F.col("first_word"))).cast("bigint").alias("first_word"),
        F.max(F.when(F.col("exact"), F.col("first_word"))).cast("bigint").alias("last_word"),
        joined("exact").alias("base_labels"), joined("accepted").alias("labels"), F.max("coverage").alias("score"),
    )
    sizes = docs.select("doc_id", F.size(words_of(F.col("text"))).cast("bigint").alias("n_words"))
    every = sizes.join(per_doc, "doc_id", "left").fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})
    return every.withColumn("doc_id", F.col("doc_id.doc_id"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences of all documents of a table folder."""
    return license_summary(read_table(spark, folder, "documents"))
