"""The job over text files: files in any order of arrival, a stop and a new
start give the rows of the batch job over the same lines."""

import os

import pytest

from ebbflow import run
from ebbflow.sources.text import read_text_feed
from ebbflow.streaming.text_feed import TextFeedRevenue


@pytest.fixture(scope="module")
def lines(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.001/feed_lines.parquet").orderBy("line_id").collect()
    return [r.line for r in rows]


def test_files_in_any_order_and_a_restart(spark, data_root, lines, scratch):
    folder, work, size = f"{scratch}/in", f"{scratch}/work", len(lines) // 4 + 1
    os.makedirs(folder)

    def arrive(k):
        with open(f"{scratch}/part", "w", encoding="utf-8", newline="") as f:
            f.write("".join(line + ("\r\n" if k % 2 else "\n") for line in lines[k * size:(k + 1) * size]))
        os.utime(f"{scratch}/part", (10**9 + k, 10**9 + k))  # files may be years old
        os.rename(f"{scratch}/part", f"{folder}/part-{k}.txt")
    arrive(3)
    arrive(1)
    job = TextFeedRevenue(spark, folder, work, max_files_per_trigger=1).start()
    job.catch_up()
    job.stop()
    arrive(0)
    job = TextFeedRevenue(spark, folder, work, max_files_per_trigger=1).start()
    arrive(2)
    job.catch_up()
    want = sorted(map(tuple, run.changelog_nation_revenue_job(spark, f"{data_root}/sf0.001").collect()))
    assert sorted(map(tuple, job.current().collect())) == want and want
    job.stop()
    written = {r.value for r in spark.read.text(f"{work}/result").collect()}
    assert written == {f"({name},{revenue},{records})" for name, revenue, records in want}
    rejects = spark.read.parquet(f"{work}/rejects").groupBy("reason").count()
    quarantined = run.feed_quarantine(spark, f"{data_root}/sf0.001").groupBy("reason").count()
    assert sorted(map(tuple, rejects.collect())) == sorted(map(tuple, quarantined.collect()))


def test_lines_are_numbered_through_all_files(spark, scratch):
    os.makedirs(f"{scratch}/in")
    # Made-up lines: blank, repeated, with outer spaces and one that looks like a header.
    text = ["line", "", " a|b ", "é", "", "same", "same", "\"quoted"]
    for name, part, end in (("c", text[5:], "\r"), ("a", text[:2], "\n"), ("b", text[2:5], "\r\n"), ("aa", [], "")):
        with open(f"{scratch}/in/{name}.txt", "w", encoding="utf-8", newline="") as f:
            f.write("".join(line + end for line in part))
    numbered = read_text_feed(spark, f"{scratch}/in").collect()
    assert sorted((r.line_no, r.line) for r in numbered) == list(enumerate(text, 1))
