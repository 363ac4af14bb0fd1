"""The long-running revenue job over a folder of text change files.

Three queries run side by side until they are stopped, each from its own
checkpoint: lines are checked and typed as files arrive, changes are admitted,
and the revenue view is brought up to date. A line's place in the feed is its
file's name and its place in the file, so files may arrive in any order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import feed as fd
from ..sources.logs import BY_TAG
from ..sources.sinks import write_once, write_result_lines
from . import guard, view
from .sources import ANY_AGE, make_folder, stream_parquet

#: A line's place: rows that a split starts with come before those of the next split.
PLACE = "struct<file:string,split:bigint,row:bigint>"
CHANGES_SCHEMA = f"table_name string, key string, seq {PLACE}, op string, copies int, row string"


def _ingest(work: str):
    """Write the typed changes and the rejected lines of a batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        place = F.struct(F.col("file"), F.col("split"), F.monotonically_increasing_id().alias("row"))
        parsed = fd.parse_feed(batch.select(place.alias("line_id"), F.col("value").alias("line"))).persist()
        typed = [guard.keyed_rows(fd.as_change_log(fd.typed(parsed, tag), tag), spec.name) for tag, spec in BY_TAG.items()]
        write_once(fd.quarantine(parsed), f"{work}/rejects/batch_id={batch_id}")
        write_once(reduce(DataFrame.unionByName, typed), f"{work}/changes/batch_id={batch_id}")
        parsed.unpersist()
    return write


class TextFeedRevenue:
    """Net revenue per nation of one order year, kept current from text files.

    ``folder`` is followed for files of ``op|tag|...`` lines; everything the job
    stores lies under ``work``, and a new start with the same folder goes on
    where the last one stopped. ``rejects`` there holds refused lines with their
    reason, ``result`` one ``(name,revenue,count)`` line per nation, replaced
    after each batch. A line item pairs with every live supplier of its
    customer's nation.
    """

    def __init__(self, spark: SparkSession, folder: str, work: str, year: int = 1994, max_files_per_trigger: int | None = None):
        self.spark, self.folder, self.work, self.year, self.files = spark, folder, work, year, max_files_per_trigger
        self.queries = []

    def start(self) -> TextFeedRevenue:
        work = self.work
        lines = self.spark.readStream.option("maxFileAge", ANY_AGE)
        if self.files:
            lines = lines.option("maxFilesPerTrigger", self.files)
        lines = lines.text(self.folder).select("value", F.col("_metadata.file_name").alias("file"),
                                               F.col("_metadata.file_block_start").alias("split"))
        for name in ("changes", "accepted"):
            make_folder(self.spark, f"{work}/{name}")
        self.queries = [
            lines.writeStream.foreachBatch(_ingest(work)).option("checkpointLocation", f"{work}/ck_ingest")
            .trigger(processingTime="1 second").start(),
            guard.start_admission(stream_parquet(self.spark, f"{work}/changes", CHANGES_SCHEMA), f"{work}/accepted",
                                  f"{work}/ck_guard", available_now=False),
            view.start_view(self.spark, f"{work}/accepted", f"{work}/sales", f"{work}/ck_view", self.year, available_now=False,
                            after=lambda: write_result_lines(self.current(), f"{work}/result"))]
        return self

    def current(self) -> DataFrame:
        """The view as it stands, readable at any time: n_name, revenue, total_records."""
        return view.read_view(self.spark, f"{self.work}/sales", f"{self.work}/accepted", "nation")

    def catch_up(self) -> None:
        """Wait until the files that are there now have reached the view."""
        for query in self.queries:
            query.processAllAvailable()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()

    def wait(self) -> None:
        """Run until stopped; a failed query raises here."""
        self.spark.streams.awaitAnyTermination()
