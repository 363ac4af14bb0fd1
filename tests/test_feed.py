"""The text change feed: checks, typing, date repair and the render round trip."""

import datetime as dt
from decimal import Decimal

from ebbflow.plans.feed_jobs import feed_logs, feed_revenue, ingest_feed
from ebbflow.plans.live import live_tables
from ebbflow.plans.q5 import nation_pairs, q5_standard
from ebbflow.sources import feed as fd

# A hand-sized changelog on which standard Q5, the nation-only match and the
# customer-key match all disagree (made up for the test).
SMALL_FEED = """+|region|1|AMERICA|c|
+|region|2|ASIA|c|
+|nation|1|NORTH|1|c|
+|nation|2|EAST|2|c|
+|supplier|10|S10|addr|1|ph|0.00|c|
+|supplier|11|S11|addr|1|ph|0.00|c|
+|supplier|20|S20|addr|2|ph|0.00|c|
+|customer|1|C1|addr|2|ph|0.00|BUILDING|c|
+|customer|7|C7|addr|1|ph|0.00|BUILDING|c|
+|orders|100|1|O|0.00|1994-01-01|5-LOW|clerk|0|c|
+|orders|101|7|O|0.00|1994-12-31|5-LOW|clerk|0|c|
+|orders|102|7|O|0.00|1995-01-01|5-LOW|clerk|0|c|
+|lineitem|100|1|20|1|1|100.00|0.10|0.00|N|O|1995-02-01|1995-02-02|1995-02-03|NONE|AIR|c|
+|lineitem|100|1|10|2|1|200.00|0.00|0.00|N|O|1995-02-01|1995-02-02|1995-02-03|NONE|AIR|c|
+|lineitem|101|1|10|1|1|50.00|0.50|0.00|N|O|1995-02-01|1995-02-02|1995-02-03|NONE|AIR|c|
+|lineitem|102|1|10|1|1|999.00|0.00|0.00|N|O|1995-02-01|1995-02-02|1995-02-03|NONE|AIR|c|"""


def feed_df(spark, text):
    lines = text.split("\n")
    return spark.createDataFrame([(i * 10, l) for i, l in enumerate(lines)], "line_id long, line string")


def rows(df):
    return sorted((r.n_name, str(r.revenue), r.total_records) for r in df.collect())


def test_three_variants_on_small_feed(spark):
    parsed = fd.parse_feed(feed_df(spark, SMALL_FEED))
    assert parsed.where("status != 'ok'").count() == 0
    live = live_tables(feed_logs(parsed))
    assert rows(q5_standard(live, 1994)) == [("EAST", "90.00", 1), ("NORTH", "25.00", 1)]
    assert rows(nation_pairs(live, 1994, "nation")) == [("EAST", "290.00", 2), ("NORTH", "50.00", 2)]
    assert rows(nation_pairs(live, 1994, "custkey")) == [("NORTH", "580.00", 4)]


def test_deletes_retract_and_reinserts_return(spark):
    # Delete order 101's line item and customer 1: nothing is left for 1994.
    text = SMALL_FEED + "\n-|lineitem|101|1|10|1|1|50.00|0.50|0.00|N|O|1995-02-01|1995-02-02|1995-02-03|NONE|AIR|c|" \
                        "\n-|customer|1|C1|addr|2|ph|0.00|BUILDING|c|"
    live = live_tables(feed_logs(fd.parse_feed(feed_df(spark, text))))
    assert rows(q5_standard(live, 1994)) == []
    # Re-insert customer 1 in nation 1: its order 100 line from supplier 10 counts for NORTH.
    text += "\n+|customer|1|C1|addr|1|ph|0.00|BUILDING|c|"
    live = live_tables(feed_logs(fd.parse_feed(feed_df(spark, text))))
    assert rows(q5_standard(live, 1994)) == [("NORTH", "200.00", 1)]


# Deliberately malformed feed lines, made up for the test.
EDGE = [
    ("+|part|1|x|", "dropped"),
    ("+|Customer|1|C1|addr|2|ph|0.00|BUILDING|c|", "dropped"),
    ("", "short_row"),
    ("no pipe here", "short_row"),
    ("+|customer|1|C1|addr|", "short_row"),
    ("+|customer|1|C1|addr|2|ph|0.00|BUILDING||", "ok"),
    ("+|customer|x|C1|addr|2|ph|0.00|BUILDING|c|", "bad_number"),
    ("+|customer|1|C1|addr|2|ph|0.001|BUILDING|c|", "bad_number"),
    ("+|customer|1|C1|addr| 2|ph|0.00|BUILDING|c|", "bad_number"),
    ("+|nation|99999999999|N|1|c|", "bad_number"),
    ("*|customer|1|C1|addr|2|ph|0.00|BUILDING|c|", "bad_op"),
    ("*|customer|1|", "bad_op"),
    ("+|orders|5|1|O|0.00||5-LOW|clerk|0|c|", "ok"),
    ("+|orders|6|1|O|0.00|26/7/1992|5-LOW|clerk|0|c|", "ok"),
    ("+|orders|7|1|O|0.00|1994-02-30|5-LOW|clerk|0|c|", "ok"),
    ("+|orders|8|1|O|0.00|1994-1-5|5-LOW|clerk|0|c|", "ok"),
    ("+|lineitem|1|1|1|1|1|1.00|0.10|0.00|N|O|junk|1995-02-02|1995-02-03|NONE|AIR|c|", "bad_date"),
    ("+|lineitem|1|1|1|1|1|1.00|0.10|0.00|N|O|1995-02-01|1995-02-02|1995-02-03|NONE|AIR|c|extra|", "ok"),
    ("-|region|3|EUROPE|c", "ok"),
]


def test_checks_in_order(spark):
    df = spark.createDataFrame([(i, l) for i, (l, _) in enumerate(EDGE)], "line_id long, line string")
    got = {r.line_id: r.status for r in fd.parse_feed(df).collect()}
    assert got == {i: s for i, (_, s) in enumerate(EDGE)}
    q = {r.line_id: (r.tag, r.reason) for r in fd.quarantine(fd.parse_feed(df)).collect()}
    assert q[2] == (None, "short_row") and q[6] == ("customer", "bad_number") and q[10] == ("customer", "bad_op")
    assert 0 not in q and 1 not in q


def test_order_date_repair(spark):
    df = spark.createDataFrame([(i, l) for i, (l, _) in enumerate(EDGE)], "line_id long, line string")
    got = {r.line_id: r.o_orderdate for r in fd.order_date_repair(fd.parse_feed(df)).collect()}
    assert got == {12: dt.date(1990, 1, 1), 13: dt.date(1971, 1, 1), 14: dt.date(1971, 1, 1), 15: dt.date(1971, 1, 1)}


def test_typed_keeps_text_exactly(spark):
    df = spark.createDataFrame([(1, "-|customer|-5|  C |a|3||-1.50|Building ||")], "line_id long, line string")
    r = fd.typed(fd.parse_feed(df), "customer").collect()[0]
    assert (r.w, r.c_custkey, r.c_name, r.c_nationkey, r.c_phone, r.c_acctbal, r.c_mktsegment, r.c_comment) == \
        (-1, -5, "  C ", 3, "", Decimal("-1.50"), "Building ", "")


def test_ingest_job_counts_and_rerun(spark, data_root, scratch):
    feed = spark.read.parquet(f"{data_root}/sf0.001/feed_lines.parquet")
    first = {tuple(r) for r in ingest_feed(spark, feed, scratch).collect()}
    again = {tuple(r) for r in ingest_feed(spark, feed, scratch).collect()}
    assert first == again
    total = sum(r[1] + r[2] + r[3] for r in first)
    assert total == feed.count() - fd.parse_feed(feed).where("status = 'dropped'").count()
    assert spark.read.parquet(f"{scratch}/lineitem").count() > 0


def test_text_feed_keeps_file_order(spark, data_root, scratch):
    from ebbflow.sources.text import read_text_feed
    feed = spark.read.parquet(f"{data_root}/sf0.001/feed_lines.parquet")
    expected = [r.line for r in feed.orderBy("line_id").collect()]
    feed.orderBy("line_id").repartition(1).select("line").write.text(f"{scratch}/one")
    feed.repartitionByRange(3, "line_id").sortWithinPartitions("line_id").select("line").write.text(f"{scratch}/three")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        for folder in ("one", "three"):
            got = read_text_feed(spark, f"{scratch}/{folder}")
            assert sorted(r.line_no for r in got.collect()) == list(range(1, len(expected) + 1))
            assert [r.line for r in got.orderBy("line_no").collect()] == expected
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_unknown_tags_appear_nowhere_and_an_empty_feed_gives_empty_tables(spark, scratch):
    # Made-up lines: an empty tag, an unknown one, one without fields.
    odd = feed_df(spark, "+||x|\n+|part|1|x|\nno fields\n+|region|1|ASIA|c|")
    counts = {r.table_name: tuple(r)[1:] for r in ingest_feed(spark, odd, f"{scratch}/odd").collect()}
    assert counts == {"region": (1, 0, 0), None: (0, 0, 1)}
    assert spark.read.parquet(f"{scratch}/odd/routed").count() == 2
    assert ingest_feed(spark, odd.limit(0), f"{scratch}/none").collect() == []
    assert feed_revenue(spark, odd.limit(0), f"{scratch}/revenue").collect() == []
    assert feed_revenue(spark, feed_df(spark, SMALL_FEED), f"{scratch}/small").count() == 2
    assert spark.read.parquet(f"{scratch}/small/lineitem").count() == 4
