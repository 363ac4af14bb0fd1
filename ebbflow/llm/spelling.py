"""Group spelling variants: words one edit apart, the rarer taken as variants of the frequent.

Candidates come from asymmetric chunks. The shorter word of a pair is cut into
two halves; one edit leaves a half whole, which the longer word holds in the
same place or shifted by one. Halves alone are shared by ever more words as the
vocabulary grows, so the damaged half is cut in two again, where one part is
whole too: three quarters of a word then have to match. The longer word offers
its grams in all places that such chunks can take. Candidates are confirmed by
their edit distance.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbflow.llm.staging import staged

RUN = "[A-Za-zÀ-ÿ]+"
PARTS = 4


def letter_runs(docs: DataFrame) -> DataFrame:
    """Every maximal run of Latin letters in the texts, A-Z lowered: doc_id, word. Null texts have none."""
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return docs.select("doc_id", F.explode(F.regexp_extract_all(lowered, F.lit(RUN), 0)).alias("word"))


def _chunks(length: Column) -> Column:
    """What is left of a word when one of its parts is damaged, for each part:
    hashes of the part's number, ``length`` (that of the shorter word of a
    pair) and the letters before and after the part."""
    def whole(part):
        before = F.floor(length * part / PARTS).cast("int")
        after = length - F.floor(length * (part + 1) / PARTS).cast("int")
        return F.xxhash64(part, length, F.left("word", before), F.right("word", after))
    return F.transform(F.array(*map(F.lit, range(PARTS))), whole)


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of ``words`` (word, n; distinct, not shorter than PARTS) that are
    one inserted, deleted or replaced code point apart, in both directions:
    word, near, near_n."""
    length = F.length("word")
    short = words.select(F.col("word").alias("a"), F.col("n").alias("a_n"), F.explode(_chunks(length)).alias("chunk"))
    offered = F.array(F.struct(F.lit(False).alias("longer"), _chunks(length).alias("chunks")),
                      F.struct(F.lit(True).alias("longer"), _chunks(length - 1).alias("chunks")))
    other = (words.select(F.col("word").alias("b"), F.col("n").alias("b_n"), F.explode(offered).alias("as"))
             .select("b", "b_n", "as.longer", F.explode("as.chunks").alias("chunk")))
    pairs = (short.join(other, "chunk").where((F.col("longer") | (F.col("a") < F.col("b"))) & (F.levenshtein("a", "b", 1) == 1))
             .select("a", "a_n", "b", "b_n").distinct())
    both = F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
                   F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")))
    return pairs.select(F.explode(both).alias("pair")).select("pair.*")


def spelling_variants(occurrences: DataFrame, least_length: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """Group the words of ``occurrences`` (word: one row each time it occurs).

    Words shorter than ``least_length`` (at least PARTS) or rarer than
    ``least_count`` are left out, and so are nulls. Returns word, n
    (occurrences), n_near (words one edit away), form (the most frequent of
    these if it occurs at least ``ratio`` times as often, else null; ties go to
    the smallest in code-point order), form_n, and root (the last form reached
    from form to form). No words give no rows.
    """
    words = staged(occurrences.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
                   .where(F.col("n") >= least_count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    form = F.when(-F.col("best.rank") >= ratio * F.col("n"), F.col("best"))
    grouped = staged(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), form["form"].alias("form"), (-form["rank"]).alias("form_n")), "forms")
    # Counts grow by the ratio from form to form, which bounds the steps; each join doubles those taken.
    roots = grouped.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(math.log(2**63, ratio)))):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = staged(roots.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")
    return grouped.join(roots, "word", "left").select(
        "word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
