"""Find credentials in texts and tell copied examples from live-looking ones.

Candidates of all documents are hashed and counted by the repositories and
owners that hold them. A value that many owners share is an example that people
copy; one that a single owner holds may be live.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbflow.llm.staging import documents, staged

#: Kinds in the order in which spans with the same start are listed: a cheap test
#: for the kind, what comes before the value inside a span, the value, and the least length.
KINDS = {
    "assign": (r"(?i)pass|secret|token|api",
               r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", r"[A-Za-z0-9+/_.=-]+", 12),
    "access": (r"AKIA", "", r"AKIA[A-Z0-9]{14,}", 18),
    "hex": (r"[0-9a-f]{16}", "", r"[0-9a-f]{16,}", 16),
    "opaque": (r"[A-Za-z0-9_-]{24}", "", r"[A-Za-z0-9_-]{24,}", 24),
}
BASE_KINDS = ("assign", "access", "hex")
#: So many owners make a value a copied example.
EXAMPLE_OWNERS = 3


def spans_of(text: Column, kind: str) -> Column:
    """All matches of one kind: order, kind, start, end (code points) and a hash of the value.

    Each match is taken with the text since the match before it, so lengths
    add up to places.
    """
    test, head, value, least = KINDS[kind]
    gap, before, found = (F.regexp_extract_all(text, F.lit(rf"(?s)\G(.*?)({head})({value})"), F.lit(i)) for i in (1, 2, 3))
    parts = F.arrays_zip(F.transform(gap, F.length).alias("gap"), F.transform(before, F.length).alias("head"), found.alias("value"))
    order = list(KINDS).index(kind)

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + part["gap"]
        end = start + part["head"] + F.length(part["value"])
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.xxhash64(part["value"]).alias("hash"))
        return F.struct(end.alias("at"), F.when(F.length(part["value"]) >= least, F.array_append(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))
    none = F.array().cast("array<struct<start:int,order:int,end:int,hash:bigint>>")
    spans = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), add)["spans"]
    return F.when(F.regexp_like(text, F.lit(test)), spans).otherwise(none)


def secrets(docs: DataFrame, repository: str, owner: str) -> DataFrame:
    """Find and judge the secrets of ``docs`` (doc_id, text and the two named columns).

    Returns doc_id and spans: kind, start, end, owners, repositories and live
    (fewer than three owners hold the value), by start, then kind. Spans of the
    kinds in BASE_KINDS all stay; a long opaque token of letters and digits is
    listed only if a single owner holds it and no other span covers it. A null
    text has no spans. Null repositories or owners count as one each.
    """
    text = F.coalesce("text", F.lit(""))
    base = F.concat(*(spans_of(text, kind) for kind in BASE_KINDS))
    found = staged(docs.select("doc_id", F.xxhash64(text).alias("text_key"), F.col(repository).alias("repository"),
                               F.col(owner).alias("owner"), base.alias("base"), _opaque(text).alias("opaque")), "secrets")
    found = found.withColumn("spans", F.array_sort(F.concat("base", F.filter("opaque", lambda o: ~F.exists(
        "base", lambda b: (b["start"] < o["end"]) & (o["start"] < b["end"]))))))
    each = found.where(F.size("spans") > 0).select("doc_id", "text_key", "repository", "owner", F.inline("spans"))
    held = (each.select("hash", "repository", "owner").distinct()
            .groupBy("hash", "owner").agg(F.count("*").alias("repositories"))
            .groupBy("hash").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories")))
    judged = (each.join(held, "hash").where(f"`order` < {len(BASE_KINDS)} OR owners = 1")
              .groupBy(F.col("doc_id").alias("of_doc"), F.col("text_key").alias("of_text"))
              .agg(F.array_sort(F.collect_set(F.struct("start", "order", "end", "owners", "repositories"))).alias("spans")))
    kinds = F.array(*map(F.lit, KINDS))
    named = F.transform("spans", lambda s: F.struct(
        F.get(kinds, s["order"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["owners"].alias("owners"),
        s["repositories"].alias("repositories"), (s["owners"] < EXAMPLE_OWNERS).alias("live")))
    same = F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.col("text_key") == F.col("of_text"))
    return (found.select("doc_id", "text_key").join(judged, same, "left")
            .select("doc_id", F.coalesce(named, F.array().cast(
                "array<struct<kind:string,start:int,end:int,owners:bigint,repositories:bigint,live:boolean>>")).alias("spans")))


def _opaque(text: Column) -> Column:
    """Long tokens; only such with a digit, a small and a capital letter look like credentials."""
    mixed = r"(?=[A-Za-z_-]*[0-9])(?=[A-Z0-9_-]*[a-z])(?=[a-z0-9_-]*[A-Z])"
    return F.when(F.regexp_like(text, F.lit(mixed + KINDS["opaque"][2])), F.filter(
        spans_of(text, "opaque"), lambda s: F.regexp_like(F.substring(text, s["start"] + 1, s["end"] - s["start"]), F.lit("^" + mixed)))
    ).otherwise(F.array().cast("array<struct<start:int,order:int,end:int,hash:bigint>>"))


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document; its source owns it."""
    found = secrets(documents(spark, data_dir), repository="doc_id", owner="source")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"),
                        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"))
