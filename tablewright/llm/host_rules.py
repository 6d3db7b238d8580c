"""Quality rules for documents, judged with the record of the host that they come from.

Every document is measured once, with array and string expressions. Rule failures are then counted per host. A host
with few documents says little by itself, so its failure rates are shrunk towards the corpus: the rates of all hosts
give a beta prior (by the method of moments), and a host's rate is the mean of its posterior. A document that breaks a
soft rule is rejected only where its host breaks that rule often; one slip on a clean host is forgiven.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.text import ASCII_SPACE, documents, let, stored, words_of

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
#: Share of words in repeated three-word windows from which a document is rejected everywhere, in per cent.
MAX_REPEATED = 50
#: A host breaks a rule often if its shrunk failure rate is so many times the mean of all hosts.
OFTEN = 1.1

#: Soft rules, as conditions that are true where a document fails.
SOFT_RULES = {
    "many_symbols": "n_symbols * 20 > word_chars",
    "repeated_lines": "n_dup_lines * 10 > n_lines * 3",
    "odd_word_length": "word_chars < n_words * 2 OR word_chars > n_words * 15",
}


def _without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def repeated_word_count(words: Column) -> Column:
    """Words inside three-word windows that stand in the array twice or more, the first one included.

    The windows' hashes are sorted together with their places, so that equal windows are neighbours; the work grows
    with n log n, also for very long documents.
    """
    def windows(w: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(w) - 3)
        return F.sort_array(F.transform(places, lambda i: F.struct(
            F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("window"), i.alias("at"))))

    def repeated_places(s: Column) -> Column:
        def same(x: Column, other: Column) -> Column:
            return F.coalesce(F.get(s, other)["window"] == x["window"], F.lit(False))
        twins = F.filter(s, lambda x, k: same(x, k - 1) | same(x, k + 1))
        return F.sort_array(F.transform(twins, lambda x: x["at"]))

    def covered(p: Column) -> Column:
        steps = F.transform(p, lambda at, k: F.least(F.lit(3), F.coalesce(F.get(p, k + 1) - at, F.lit(3))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    counted = let(let(let(words, windows), repeated_places), covered)
    return F.when(F.size(words) > 3, counted).otherwise(0).cast("long")


def measure(docs: DataFrame) -> DataFrame:
    """Add to (id, version, host, text) the counts that the rules use, and drop the text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(ASCII_SPACE)) != "")
    sized = docs.withColumn("words", words_of(text, SPACES)).withColumn("lines", lines)
    counted = sized.select(
        "id", "version", "host",
        F.size("words").cast("long").alias("n_words"),
        _without(text, ASCII_SPACE).cast("long").alias("word_chars"),
        (F.length(text) - _without(text, SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_word_count(F.col("words")).alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return counted.withColumn("base_failed", failed).withColumns({rule: F.expr(fails) for rule, fails in SOFT_RULES.items()})


def host_rates(measured: DataFrame) -> DataFrame:
    """Per host its document count and, for each soft rule, the failure rate shrunk by the corpus's beta prior.

    ``<rule>_often`` says whether that rate stands out from the other hosts'. Where all hosts break a rule alike, none does.
    """
    hosts = measured.groupBy("host").agg(
        F.count("*").alias("n_docs"), *[F.count_if(rule).alias(rule) for rule in SOFT_RULES])
    hosts = stored(hosts, "host-rates")
    moments = hosts.agg(*[f(F.col(rule) / F.col("n_docs")).alias(f"{rule}_{name}") for rule in SOFT_RULES
                          for name, f in (("mean", F.avg), ("variance", F.var_pop))])

    def shrunk(rule: str) -> Column:
        mean, variance = F.col(f"{rule}_mean"), F.col(f"{rule}_variance")
        # Beta(a, b) has variance mean * (1 - mean) / (a + b + 1). Hosts that all agree give a strong prior, not an infinite one.
        spread = F.coalesce(F.try_divide(mean * (1 - mean), variance) - 1, F.lit(1000.0))
        weight = F.least(F.lit(1000.0), F.greatest(F.lit(1.0), spread))
        return (F.col(rule) + weight * mean) / (F.col("n_docs") + weight)

    return hosts.join(F.broadcast(moments)).select(
        "host", "n_docs", *[shrunk(rule).alias(f"{rule}_rate") for rule in SOFT_RULES],
        *[(shrunk(rule) > OFTEN * F.col(f"{rule}_mean")).alias(f"{rule}_often") for rule in SOFT_RULES])


def judge(docs: DataFrame) -> DataFrame:
    """Measure documents given as (id, version, host, text) and add ``kept``.

    Documents without a host are judged together, as if they shared one.
    """
    measured = stored(measure(docs), "document-measures")
    rates = host_rates(measured).withColumnRenamed("host", "rated_host")
    broken = F.lit(False)
    for rule in SOFT_RULES:
        broken = broken | (F.col(rule) & (F.col(f"{rule}_often")))
    return (measured.join(rates, F.col("host").eqNullSafe(F.col("rated_host")))
            .withColumn("kept", ~F.col("base_failed") & ~broken).drop("rated_host"))


def _narrow(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("version"),
                       F.col("source").alias("host"), "text")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """Keep the rows whose document passes, with all their columns.

    A null or empty text has no words and fails. Repeated rows are judged alike, and each counts for its host.
    """
    good = judge(_narrow(docs)).where("kept").select(F.col("id").alias("__id"), F.col("version").alias("__version"))
    return docs.join(good, docs["doc_id"].eqNullSafe(good["__id"]) & (F.xxhash64(docs["text"]) == good["__version"]),
                     "left_semi")


def quality_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its measures, the base verdict, the soft rules' verdicts and whether it is kept."""
    return judge(_narrow(documents(spark, folder))).select(
        F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", *SOFT_RULES, *[f"{rule}_rate" for rule in SOFT_RULES])
