"""Licence notices in texts, by phrases and by set similarity with known notices.

A text holds a notice if a run of its words, little longer than the notice, has at least
``CONTAINMENT`` of the notice's distinct words, among them all that name the licence, and
none that would name another. Line ends don't matter, since notices are
wrapped at any width. Runs are looked for in overlapping blocks of words, each twice as long
as the longest run. Comparing every block with every notice is avoided as in exact
set-similarity joins: words are ordered by how many texts have them, the rarest first. A
block with enough of a notice's words has at least one of its rarest few (the prefix), so
only texts with one of those are cut into blocks, and only those words are joined on; blocks
with too few words (length) and pairs whose remaining words can't make up the missing ones
(position) are dropped before runs are compared.

Everything is a DataFrame operation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
"""Words of lower-cased text: ASCII letters and digits, and all characters beyond ASCII."""
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
"""What stands between words, before lower-casing."""

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
"""Phrases that name a licence, and its label."""

NOTICES = [
    ("gpl", "this work is licensed under the gnu general public license version 3", "gnu", "lesser affero"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license", "gnu", "lesser affero"),
    ("lgpl", "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license", "gnu lesser", ""),
    ("apache", "licensed under the apache license version 2 0", "apache", ""),
    ("mit", "released under the mit license", "mit", ""),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "", ""),
    ("bsd", "released under the bsd license", "bsd", ""),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "", ""),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla", ""),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license", "creative commons attribution", "noncommercial sharealike noderivatives noderivs"),
    ("cc-by-nc", "this work is licensed under a creative commons attribution noncommercial 4 0 international license", "creative commons attribution noncommercial", "sharealike noderivatives noderivs"),
    ("cc-by-nc", "creative commons attribution noncommercial 4 0", "creative commons attribution noncommercial", "sharealike noderivatives noderivs"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc", "sa nd"),
]
"""Notices as they open or stand in texts: the label, the notice, the words of it that must
not be missing, and words that would make it another licence's."""

CONTAINMENT = 0.8


def phrase_places(text: Column, phrase: str) -> Column:
    """Where a phrase's words stand consecutively: the word before which each place lies.

    ``text`` is lower-case words with single spaces. Each place is marked by a newline,
    which no word holds; the words before a mark are counted by their spaces.
    """
    first, _, rest = phrase.partition(" ")
    marked = F.regexp_replace(F.concat(F.lit(" "), text, F.lit(" ")), f" (?={first} {rest} )", " \n")
    pieces = F.split(marked, "\n")
    spaces = F.transform(pieces, lambda p: F.length(p) - F.length(F.replace(p, F.lit(" "), F.lit(""))))
    places = F.aggregate(
        F.slice(spaces, 1, F.size(spaces) - 1),
        F.array().cast("array<int>"),
        lambda found, n: F.concat(found, F.array(F.coalesce(F.try_element_at(found, F.lit(-1)), F.lit(-1)) + n)),
    )
    has = F.contains(F.concat(F.lit(" "), text, F.lit(" ")), F.lit(f" {phrase} "))
    return F.when(has, places).otherwise(F.array().cast("array<int>"))


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def noticed_blocks(docs: DataFrame, notices: list[tuple[str, str, str, str]] = NOTICES, containment: float = CONTAINMENT) -> DataFrame:
    """Every block of words that holds a notice: ``doc_id``, ``block`` (from 0), ``label`` and
    ``contained``, the share of the notice's words that stand together. Blocks overlap, so a
    notice may be in two."""
    spark = docs.sparkSession
    sets = [set(text.split()) for _, text, _, _ in notices]
    need = lambda size: math.ceil(containment * size - 1e-9)
    runs = [math.ceil(len(text.split()) / containment) for _, text, _, _ in notices]
    step = max(runs)
    vocabulary = F.array(*(F.lit(w) for w in sorted(set().union(*sets))))
    words = F.split(F.regexp_replace(F.lower("text"), BETWEEN, " "), " ")
    texts = docs.where("text is not null").select("doc_id", words.alias("words"))

    # How many texts have each word; ranks start with the rarest. One row for each word of a notice.
    seen = texts.select(F.explode(F.array_intersect("words", vocabulary)).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    counts = {r["word"]: r["n"] for r in seen.collect()}
    order = {w: i + 1 for i, w in enumerate(sorted(set().union(*sets), key=lambda w: (counts.get(w, 0), w)))}
    prefixes = []
    for notice, own in enumerate(sets):
        ordered = sorted(own, key=order.get)
        least = need(len(own))
        ranks = [order[w] for w in ordered]
        label, _, needed, barred = notices[notice]
        prefixes += [(label, ordered, needed.split(), barred.split(), ranks, least, runs[notice], r, i) for i, r in enumerate(ranks[: len(own) - least + 1])]
    wanted = spark.createDataFrame(prefixes, "label string, named array<string>, needed array<string>, barred array<string>, want array<int>, least int, run int, rank int, place int")
    rare = sorted({p[7] for p in prefixes})
    rare_words = F.array(*(F.lit(w) for w, r in order.items() if r in set(rare)))

    starts = F.sequence(F.lit(1), F.size("words"), F.lit(step))
    blocks = (
        texts.where(F.arrays_overlap("words", rare_words))
        .select("doc_id", F.posexplode(F.transform(starts, lambda at: F.slice("words", at, 2 * step))).alias("block", "words"))
        .where(F.arrays_overlap("words", rare_words))
    )
    rank = F.create_map(*(F.lit(x) for pair in order.items() for x in pair))
    ranked = blocks.select("doc_id", "block", "words", F.array_sort(F.transform(F.array_intersect("words", vocabulary), lambda w: rank[w])).alias("have"))
    keyed = ranked.select("*", F.explode(F.array_intersect("have", F.array(*(F.lit(r) for r in rare)))).alias("rank"))
    left = F.least(F.size("want") - F.col("place"), F.size("have") - F.array_position("have", F.col("rank")) + 1)
    # The first common word decides, so a pair is compared once; the others fail here.
    common = F.array_intersect("have", "want")
    run_starts = F.sequence(F.lit(1), F.greatest(F.size("words") - F.col("run") + 1, F.lit(1)))

    def held(run: Column) -> Column:
        named = (F.size(F.array_except("needed", run)) == 0) & ~F.arrays_overlap(run, F.col("barred"))
        return F.when(named, F.size(F.array_intersect(run, F.col("named")))).otherwise(0)

    together = F.array_max(F.transform(run_starts, lambda at: held(F.slice("words", at, F.col("run")))))
    return (
        keyed.join(F.broadcast(wanted), "rank")  # as many rows as the notices have words
        .where((F.size("have") >= F.col("least")) & (left >= F.col("least")))
        .where((F.size(common) >= F.col("least")) & (F.get(common, F.lit(0)) == F.col("rank")))
        .select("doc_id", "block", "label", "least", "want", together.alias("together"))
        .where(F.col("together") >= F.col("least"))
        .select("doc_id", "block", "label", (F.col("together") / F.size("want")).alias("contained"))
    )


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licences named or noticed in every row of ``docs``.

    ``n_words``; ``n_base``, ``first_word`` and ``last_word``: how often a phrase of
    ``PHRASES`` stands in the text, and the first and last word where one starts;
    ``base_labels`` of those phrases; ``labels`` of phrases and notices together; and
    ``score``, 1 where a phrase stands, else the largest share of a notice found, else 0.

    A null text counts as empty. Rows that share a ``doc_id`` or have none are judged each by
    its own text.
    """
    text = F.coalesce("text", F.lit(""))
    spaced = F.trim(F.regexp_replace(text, BETWEEN, " "))
    # Ids may repeat or be null, so notices find their way back by the text as well.
    key = F.struct(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.xxhash64("text")).alias("row")
    counted = docs.select("doc_id", key, spaced.alias("spaced")).select(
        "doc_id",
        "row",
        F.when(F.col("spaced") == "", 0)
        .otherwise(F.length("spaced") - F.length(F.replace("spaced", F.lit(" "), F.lit(""))) + 1)
        .cast("long")
        .alias("n_words"),
        # Few texts name a licence; only those are looked at closely.
        F.when(F.lower("spaced").rlike("|".join(PHRASES)), _lower(F.col("spaced"))).otherwise("").alias("spaced"),
    )
    found = counted.select("doc_id", "row", "n_words", *(phrase_places(F.col("spaced"), p).alias(f"p{i}") for i, p in enumerate(PHRASES)))
    places = F.flatten(F.array(*(F.col(f"p{i}") for i in range(len(PHRASES)))))
    named = F.array(*(F.when(F.size(f"p{i}") > 0, F.lit(label)) for i, label in enumerate(PHRASES.values())))
    base = found.select("doc_id", "row", "n_words", places.alias("places"), F.array_sort(F.array_distinct(F.array_compact(named))).alias("base"))
    noticed = noticed_blocks(docs.select(key.alias("doc_id"), "text")).groupBy(F.col("doc_id").alias("row")).agg(F.collect_set("label").alias("more"), F.max("contained").alias("contained"))
    return base.join(noticed, "row", "left").select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places").cast("long").alias("first_word"),
        F.array_max("places").cast("long").alias("last_word"),
        F.array_join("base", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base", F.coalesce("more", F.array().cast("array<string>")))), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("contained", F.lit(0.0))).alias("score"),
    )
