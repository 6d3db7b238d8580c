"""Find license notices in documents by diagonal voting.

Each pair of neighbouring words in a document votes: where a template has the same pair, the difference of the two
places (the diagonal) says where the template would begin. An exact copy gives all its votes to one diagonal; a word
put in or left out moves the rest of a copy to the next one, so neighbouring diagonals are merged. A span counts as the
template if enough of the template's pairs voted for it, and if the words that tell licenses apart stand there unchanged.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.text import NOT_IN_WORDS, documents, plain_words

#: Phrases that must stand word for word, by label.
PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}

#: The header that GNU licenses ask for in each source file.
GNU_HEADER = ("under the terms of the [gnu {name} public] license as published by the free software foundation either"
              " [version {version}] of the license")

#: Openings of common license notices, by SPDX name; a license may have several. Copies may differ in a few words, but
#: not in those in brackets, which tell licenses apart.
NOTICES: dict[str, str | tuple[str, ...]] = {
    "0bsd": "permission to use copy modify and or distribute this software for any purpose with or without fee is"
            " hereby granted",
    "agpl-3.0": ("licensed under the [gnu affero general public] license [version 3]",
                 GNU_HEADER.format(name="affero general", version="3")),
    "apache-2.0": "licensed under the [apache] license [version 2.0]",
    "bsd-2-clause": "redistribution and use in source and binary forms with or without modification are permitted"
                    " provided that the following conditions are met",
    "bsd-3-clause": "may be used to [endorse or promote products] derived from this software without specific prior written"
                    " permission",
    "cc-by-4.0": ("licensed under a creative [commons attribution 4.0] international license", "licensed under [cc by 4.0]"),
    "cc-by-nc-4.0": ("licensed under a creative commons [attribution noncommercial 4.0] international license",
                     "licensed under [cc by nc 4.0]"),
    "cc-by-nc-nd-4.0": ("licensed under a creative commons [attribution noncommercial noderivatives 4.0] international license",
                        "licensed under [cc by nc nd 4.0]"),
    "cc-by-nc-sa-4.0": ("licensed under a creative commons [attribution noncommercial sharealike 4.0] international license",
                        "licensed under [cc by nc sa 4.0]"),
    "cc-by-nd-4.0": ("licensed under a creative commons [attribution noderivatives 4.0] international license",
                     "licensed under [cc by nd 4.0]"),
    "cc-by-sa-4.0": ("licensed under a creative commons [attribution sharealike 4.0] international license",
                     "licensed under [cc by sa 4.0]"),
    "gpl-2.0": ("licensed under the [gnu general public] license [version 2]",
                 GNU_HEADER.format(name="general", version="2")),
    "gpl-3.0": ("licensed under the [gnu general public] license [version 3]",
                 GNU_HEADER.format(name="general", version="3")),
    "isc": "permission to use copy modify and or distribute this software for any purpose with or without fee is"
           " hereby granted [provided that the above copyright notice] and this permission notice appear in all copies",
    "lgpl-2.1": ("licensed under the [gnu lesser general public] license [version 2.1]",
                 GNU_HEADER.format(name="lesser general", version="2.1")),
    "lgpl-3.0": ("licensed under the [gnu lesser general public] license [version 3]",
                 GNU_HEADER.format(name="lesser general", version="3")),
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
           " documentation files",
    "mpl-2.0": "this source code form is subject to the terms of the [mozilla public] license [v 2.0]",
}

#: Notices that open like a longer one; they count only where the longer one isn't found.
PART_OF = {"0bsd": "isc", "bsd-2-clause": "bsd-3-clause"}

#: Share of a notice's word pairs that must vote for a span.
MIN_VOTES = 0.8
#: Diagonals at most this far apart belong to one copy.
MAX_SHIFT = 2


def _fixed_pairs(text: str) -> list[int]:
    """Places of the word pairs that lie inside brackets."""
    fixed, at = [], 0
    for k, part in enumerate(re.split(r"[\[\]]", text)):
        n = len([word for word in re.split(NOT_IN_WORDS, part.lower()) if word])
        fixed += range(at, at + n - 1) if k % 2 else []
        at += n
    return fixed


def _templates(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str | tuple[str, ...]]) -> DataFrame:
    """One row per word pair of each template; a few hundred rows, set by the two tables above."""
    def entry(label: str, text: str, exact: bool, form: int = 0):
        fixed = F.array(*map(F.lit, _fixed_pairs(text))).cast("array<int>")
        return F.struct(F.lit(label).alias("label"), F.lit(text).alias("text"), F.lit(exact).alias("exact"),
                        F.lit(form).alias("form"), fixed.alias("fixed"))
    entries = [entry(*x, True) for x in phrases.items()]
    for label, forms in notices.items():
        entries += [entry(label, text, False, k) for k, text in enumerate([forms] if isinstance(forms, str) else forms)]
    words = (spark.range(1).select(F.inline(F.array(*entries)))
             .select("label", "exact", "form", "fixed", plain_words(F.col("text")).alias("words")))
    return (words.select("*", F.posexplode("words").alias("place", "word"))
            .where(F.col("place") < F.size("words") - 1)
            .select("label", "exact", "form", "fixed", "place", (F.size("words") - 1).alias("pairs"),
                    F.xxhash64("word", F.get("words", F.col("place") + 1)).alias("template_pair")))


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES,
                  notices: dict[str, str | tuple[str, ...]] = NOTICES) -> DataFrame:
    """Per document (id, version) its words and the spans of phrases and notices.

    ``docs`` has the columns id, version and text. ``spans`` is an array of (start, label, exact, share), where ``start``
    counts words from 0 and ``share`` is the part of the template found. Phrases (two words or more) are found word for
    word. A null or empty text has no words and no spans. Repeated rows give one row.
    """
    templates = F.broadcast(_templates(docs.sparkSession, phrases, notices))
    words = docs.select("id", "version", plain_words(F.col("text")).alias("words"))
    pairs = (words.select("id", "version", "words", F.posexplode_outer("words").alias("at", "word"))
             .select("id", "version", F.size("words").alias("n_words"), "at",
                     F.xxhash64("word", F.get("words", F.col("at") + 1)).alias("pair")))
    votes = (pairs.join(templates, pairs["pair"] == templates["template_pair"], "left")
             .groupBy("id", "version", "n_words", "label", "exact", "form", "fixed", "pairs",
                      (F.col("at") - F.col("place")).alias("diagonal"))
             .agg(F.when(F.first("label").isNotNull(), F.collect_set("place")).alias("places")))
    # Phrases must have all their votes on one diagonal; notices may spread over neighbouring ones.
    in_order = Window.partitionBy("id", "version", "label", "exact", "form").orderBy("diagonal")
    apart = F.coalesce(F.col("exact"), F.lit(True)) | (
        F.col("diagonal") - F.lag("diagonal").over(in_order) > MAX_SHIFT)
    merged = (votes.withColumn("copy", F.sum(F.coalesce(apart, F.lit(True)).cast("int")).over(in_order))
              .groupBy("id", "version", "n_words", "label", "exact", "form", "fixed", "pairs", "copy")
              .agg(F.min("diagonal").alias("start"),
                   F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"))
              .withColumn("votes", F.size("places")))
    share = F.col("votes") / F.col("pairs")
    verified = F.when(F.col("exact"), share == 1).otherwise(
        (share >= MIN_VOTES) & (F.size(F.array_except("fixed", "places")) == 0))
    span = F.when(verified, F.struct(F.greatest("start", F.lit(0)).alias("start"), "label", "exact", share.alias("share")))
    found = merged.groupBy("id", "version").agg(F.max("n_words").cast("long").alias("n_words"),
                                                F.sort_array(F.collect_list(span)).alias("spans"))
    labels = F.transform("spans", lambda s: s["label"])

    def stands(s: Column) -> Column:
        """Whether a span's notice isn't just the opening of a longer one that was found."""
        return reduce(lambda held, pair: held & ~((s["label"] == pair[0]) & F.array_contains(labels, pair[1])),
                      PART_OF.items(), F.lit(True))
    return found.withColumn("spans", F.filter("spans", stands))


def documents_view(docs: DataFrame) -> DataFrame:
    """The columns that ``scan_licenses`` takes, from rows (doc_id, text)."""
    return docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("version"), "text")


def license_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: exact license phrases with their places, all license labels, and the best notice's score."""
    exact = F.filter("spans", lambda s: s["exact"])

    def labels(spans):
        return F.array_join(F.sort_array(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    starts = F.transform(exact, lambda s: s["start"])
    return scan_licenses(documents_view(documents(spark, folder))).select(
        F.col("id").alias("doc_id"), "n_words", F.size(exact).cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"), F.array_max(starts).cast("long").alias("last_word"),
        labels(exact).alias("base_labels"), labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["share"])), F.lit(0.0)).alias("score"))
