"""Licence notices in texts, found through a positional index of rare words.

The words of the licence templates form the index.  In each text that holds
the words of a template's key phrase, the two of them with the highest IDF are
looked up.  Each of their places says where the template would start, and
where both agree the template is a candidate.  The key phrase must then stand
there word for word, and all words of the template that stand in their places
support the match.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.llm.blocks import stored

BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Phrases that give a label wherever they stand.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
#: Templates: label, notice, and the key phrase that must stand in it.
TEMPLATES = [
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    ("gpl-3.0", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    ("gpl-2.0", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    ("cc-by-4.0", "licensed under cc by 4 0", "cc by 4 0"),
    ("cc-by-sa-4.0", "licensed under cc by sa 4 0", "cc by sa 4 0"),
    ("cc-by-nc-4.0", "licensed under cc by nc 4 0", "cc by nc 4 0"),
    ("mit", "released under the mit license", "the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
     "permission is hereby granted free of charge"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
     "redistribution and use in source and binary forms"),
]
#: Standard notices and identifiers that are their own key phrase.
TEMPLATES += [(label, notice, notice) for label, notice in [
    *((f"{short}-{n}.0", f"gnu {name}general public license as published by the free software foundation either version {n} of the license")
      for short, name, numbers in (("gpl", "", (2, 3)), ("agpl", "affero ", (3,)), ("lgpl", "lesser ", (3,))) for n in numbers),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0"),
    ("epl-2.0", "made available under the terms of the eclipse public license 2 0"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("mit", "spdx license identifier mit"), ("apache-2.0", "spdx license identifier apache 2 0"),
    ("gpl-2.0", "spdx license identifier gpl 2 0"), ("gpl-3.0", "spdx license identifier gpl 3 0"),
    ("mpl-2.0", "spdx license identifier mpl 2 0"), ("bsd", "spdx license identifier bsd"),
]]
LEAST_SCORE = 0.5


def _count(spaced: Column) -> Column:
    """Words of a text in which each word has a space on either side."""
    return F.floor((F.length(spaced) - F.length(F.replace(spaced, F.lit(" "), F.lit("")))) / 2)


def _spaced(phrase: str) -> str:
    return " " + phrase.replace(" ", "  ") + " "


def _holds(present: Column, key: list[str]) -> Column:
    """Whether all words of a key phrase are among a text's licence words."""
    return F.size(F.array_except(F.array(*[F.lit(w) for w in sorted(set(key))]), present)) == 0


def _score(notice: list[str], key: list[str], idf: dict[str, float]) -> Column:
    """The largest share of a notice's weight that stands in ``words`` around its key phrase; null without the phrase."""
    if not idf.keys() >= set(key):
        return F.lit(None).cast("double")
    key_at = next(i for i in range(len(notice)) if notice[i:i + len(key)] == key)
    rare = sorted(range(len(key)), key=lambda i: (-idf[key[i]], i))[:2]
    stands = lambda start, at: F.coalesce(F.get("words", start + at) == notice[at], F.lit(False))

    def starts_by(at: int) -> Column:
        return F.array_compact(F.transform("words", lambda w, i: F.when(w == key[at], i - key_at - at)))

    starts = reduce(F.array_intersect, map(starts_by, rare))
    whole = sum(idf.get(w, 0.0) for w in set(notice))

    def share(start: Column) -> Column:
        places = {w: [at for at, x in enumerate(notice) if x == w] for w in sorted(idf.keys() & set(notice))}
        return F.least(F.lit(1.0), sum((F.when(reduce(Column.__or__, [stands(start, at) for at in ats]), idf[w]).otherwise(0.0)
                                        for w, ats in places.items()), F.lit(0.0)) / whole)

    found = F.filter(starts, lambda s: reduce(Column.__and__, [stands(s, key_at + i) for i in range(len(key))]))
    return F.when(_holds(F.col("present"), key), F.array_max(F.transform(found, share)))


def license_notices(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score) for every row.

    Words are runs of a-z, 0-9 and characters beyond ASCII, after A-Z became
    small.  ``labels`` holds the phrases' labels and those of the templates
    found; ``score`` is the largest share of a found template's weight that
    supports it, 0 without one.  Null texts have no words.
    """
    vocabulary = F.array(*[F.lit(w) for w in sorted({w for _, notice, _ in TEMPLATES for w in notice.split()})])
    plain = F.trim(F.regexp_replace(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), BETWEEN, " "))
    rows = docs.select(docs[doc_id].alias("doc_id"), plain.alias("plain"))
    spaced = F.when(F.col("plain") == "", "").otherwise(
        F.concat(F.lit(" "), F.replace("plain", F.lit(" "), F.lit("  ")), F.lit(" ")))
    places, firsts, lasts, labels = F.lit(0), [], [], []
    rows = rows.withColumn("any", F.expr(" or ".join(f"contains(plain, '{p}')" for p in PHRASES)))
    rows = rows.withColumn("spaced", F.when(F.col("any"), spaced)).withColumn(
        "n_words", F.when(F.col("plain") == "", 0).otherwise(
            F.length("plain") - F.length(F.replace("plain", F.lit(" "), F.lit(""))) + 1).cast("long"))
    for phrase, label in PHRASES.items():
        key, size = _spaced(phrase), len(phrase.split())
        here = F.contains("spaced", F.lit(key))
        places += F.when(here, F.floor((F.length("spaced") - F.length(F.replace("spaced", F.lit(key), F.lit(""))))
                                       / len(key))).otherwise(0)
        firsts.append(F.when(here, _count(F.substring_index("spaced", key, 1))))
        lasts.append(F.when(here, F.col("n_words") - _count(F.substring_index("spaced", key, -1)) - size))
        labels.append(F.when(here, label))
    rows = rows.withColumn("present", F.array_intersect(F.split("plain", " "), vocabulary))
    found = stored(rows.select(
        "doc_id", "n_words", places.cast("long").alias("n_base"), F.least(*firsts).cast("long").alias("first_word"),
        F.greatest(*lasts).cast("long").alias("last_word"),
        F.array_sort(F.array_distinct(F.array_compact(F.array(*labels)))).alias("base"),
        "present", F.when(reduce(Column.__or__, [_holds(F.col("present"), key.split()) for _, _, key in TEMPLATES]),
                          F.split("plain", " ")).alias("words")), "notices")

    total = found.count()
    idf = {r.word: r.idf for r in found.select(F.explode("present").alias("word")).groupBy("word").count()
           .select("word", F.log((F.lit(total) + 1) / F.col("count")).alias("idf")).collect()}
    scores = [_score(notice.split(), key.split(), idf) for _, notice, key in TEMPLATES]
    found = found.withColumn("scores", F.when(F.col("words").isNotNull(), F.array(*scores)))
    more = F.array_compact(F.array(*[F.when(F.col("scores")[n] >= LEAST_SCORE, label)
                                     for n, (label, _, _) in enumerate(TEMPLATES)]))
    score = F.array_max(F.filter("scores", lambda x: x >= LEAST_SCORE))
    joined = F.array_join(F.array_sort(F.array_union("base", more)), ",")
    return found.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", F.array_join("base", ",").alias("base_labels"),
        joined.alias("labels"), F.coalesce(score, F.lit(0.0)).alias("score"))
