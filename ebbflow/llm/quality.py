"""Quality rules for documents, some of them enforced host by host.

Every text is measured on its own. Failures of each host rule are then counted
by host, and each host's failure rate is shrunk towards the corpus by a beta
prior fitted to all hosts, so that a host with few documents is not judged by
chance. Where a rule's rate stays high, the host's documents have to pass it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbflow.llm.staging import documents, staged

#: ASCII white space other than the blank, and as many blanks.
OTHER_SPACE, BLANKS = "\t\n\x0b\f\r", " " * 5
SYMBOLS = "#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
#: Signs of poor text that good documents can show too; each is enforced only on hosts that abound in it.
HOST_RULES = {
    "symbols": "10 * n_symbols > word_chars",
    "repeats": "100 * n_repeat_words > 15 * n_words",
    "long_words": "word_chars > 15 * n_words",
}
#: A rule is enforced on a host once more than this share of its documents is expected to fail it.
SUSPECT_RATE = 0.5


def _let(value: Column, body) -> Column:
    """``body`` of ``value``, with ``value`` computed once a row."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """How many words lie in runs of 8 words that the text holds at least twice."""
    def covered(windows: Column) -> Column:
        placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))

        def twins(rows: Column) -> Column:
            same = lambda a, b: F.coalesce(F.get(rows, a)["hash"] == b["hash"], F.lit(False))
            return F.filter(rows, lambda row, i: same(i - 1, row) | same(i + 1, row))
        starts = F.array_sort(F.transform(_let(placed, twins), lambda row: row["at"]))
        total = F.aggregate(starts, F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")), lambda done, at: F.struct(
            (done["n"] + F.least(F.lit(WINDOW), at - done["last"])).alias("n"), at.alias("last")))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(total["n"])

    starts = F.sequence(F.lit(1), F.size(words) - (WINDOW - 1))
    hashed = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, WINDOW)))
    return F.when(F.size(words) <= WINDOW, 0).otherwise(_let(hashed, covered)).cast("long")


def measures(text: Column) -> Column:
    """Counts that the rules need: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words."""
    spaced = F.translate(text, OTHER_SPACE, BLANKS)
    words = F.array_remove(F.split(spaced, " "), "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(OTHER_SPACE + " ")) != "")
    return _let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.replace(spaced, F.lit(" "), F.lit(""))).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        _let(lines, lambda rows: F.size(rows) - F.size(F.array_distinct(rows))).cast("long").alias("n_dup_lines"),
        repeated_words(w).alias("n_repeat_words")))


def _named(conditions: dict[str, Column]) -> Column:
    """The names of the conditions that hold."""
    return F.array_compact(F.array(*[F.when(holds, name) for name, holds in conditions.items()]))


def enforced_rules(rows: DataFrame) -> DataFrame:
    """The rules that each host's documents have to pass: of_host, enforced.

    ``rows`` has host and failed_rules, the names of the rules a document fails.
    """
    hosts = staged(rows.groupBy("host").agg(
        F.count("*").alias("n"), *[F.count_if(F.array_contains("failed_rules", rule)).alias(rule) for rule in HOST_RULES]), "quality-hosts")
    means = hosts.agg(F.sum("n").alias("n"), F.count("*").alias("hosts"), *[(F.sum(r) / F.sum("n")).alias(r) for r in HOST_RULES]).first()
    if not means["n"]:
        return hosts.select(F.col("host").alias("of_host"), F.array().cast("array<string>").alias("enforced"))
    spreads = hosts.agg(*[(F.sum(F.col("n") * (F.col(r) / F.col("n") - means[r]) ** 2) / means["n"]).alias(r) for r in HOST_RULES]).first()
    suspect = {}
    for rule in HOST_RULES:
        # Method of moments for a beta prior: the spread of host rates beyond what their sizes explain.
        chance = means[rule] * (1 - means[rule])
        between = max(spreads[rule] - chance * means["hosts"] / means["n"], 1e-6)
        strength = max(chance / between - 1, 1.0)
        suspect[rule] = (F.col(rule) + means[rule] * strength) / (F.col("n") + strength) > SUSPECT_RATE
    return hosts.select(F.col("host").alias("of_host"), _named(suspect).alias("enforced"))


def judged(docs: DataFrame, host: str = "source") -> DataFrame:
    """Measure and judge ``docs`` (doc_id, text and the ``host`` column).

    Returns doc_id, text_key (a hash of the text), host, the measures,
    base_failed, failed_rules and enforced (names of host rules that the
    document fails, and that its host has to pass) and kept: neither did the
    base rules fail nor a rule that is enforced. A null text has no words and
    fails. A null host is one host of its own. Rows that share a doc_id are
    judged each. An empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.xxhash64(text).alias("text_key"), F.col(host).cast("string").alias("host"),
                       measures(text).alias("m")).select("doc_id", "text_key", "host", "m.*")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    host_rules = _named({name: F.expr(rule) for name, rule in HOST_RULES.items()})
    rows = staged(rows.withColumns({"base_failed": failed, "failed_rules": host_rules}), "quality")
    return (rows.join(enforced_rules(rows), F.col("host").eqNullSafe(F.col("of_host")))
            .withColumn("kept", ~F.col("base_failed") & ~F.arrays_overlap("failed_rules", "enforced")).drop("of_host"))


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict for every document; its source is its host."""
    return judged(documents(spark, data_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "failed_rules", "enforced")
