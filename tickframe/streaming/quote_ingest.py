"""Streaming ingest of delivered quote files.

Files land in a folder as Parquet, each landed file holding whole delivered
files: one row per line with the delivery's metadata (file_id, symbol,
header, received_at, line_no, line). A structured stream reads the folder;
every micro-batch is parsed with the same rules as the batch cleaning job.

The bars table is a merge-on-read table keyed by (symbol, date): each
micro-batch appends its best candidate per key, with the line's rank
(received_at, file_id, line_no), and readers keep the highest-ranked row per
key. Late files and restatements of old dates apply like any others;
nothing is dropped for lateness, so no watermark is involved. Nothing is
ever overwritten: a micro-batch replayed after a failure appends the same
rows again, which does not change what readers see. Bad lines go to a side
table with their micro-batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickframe.plans.incremental import TABLE_SCHEMA, winning_bars
from tickframe.session import path_exists
from tickframe.sources import quotes

LANDED_SCHEMA = ("file_id bigint, symbol string, header string, received_at timestamp, "
                 "line_no int, line string")
ERRORS_SCHEMA = "file_id bigint, line_no int, symbol string, reason string, batch_id bigint"


def append_batch(batch: DataFrame, batch_id: int, bars_path: str, errors_path: str) -> None:
    """Parse one micro-batch of landed lines and append its results."""
    files = batch.select("file_id", "symbol", "header", "received_at").distinct()
    # A landed file is read by few tasks; its lines are spread over all cores to be parsed.
    tasks = 3 * batch.sparkSession.sparkContext.defaultParallelism
    lines = batch.select("file_id", "line_no", "line").repartition(tasks, "file_id", "line_no")
    parsed = quotes.parse_lines(lines, files).drop("line").persist()
    try:
        (quotes.line_errors(parsed).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("append").parquet(errors_path))
        fresh = parsed.where(F.col("reason").isNull()).select(
            "symbol", "date", "open", "high", "low", "close", "volume", "file_id", "received_at", "line_no")
        # Not partitioned by symbol: a micro-batch holds a few bars of very many symbols.
        winning_bars(fresh).write.mode("append").parquet(bars_path)
    finally:
        parsed.unpersist()


def start_quote_ingest(spark: SparkSession, landing_path: str, bars_path: str, errors_path: str,
                       checkpoint_path: str, files_per_batch: int = 1,
                       available_now: bool = True) -> StreamingQuery:
    """Start the ingest stream; with ``available_now`` it stops once the landed
    files are processed, otherwise it keeps polling the landing folder."""
    stream = (spark.readStream.schema(LANDED_SCHEMA)
              .option("maxFilesPerTrigger", files_per_batch).parquet(landing_path))

    def each(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, batch_id, bars_path, errors_path)

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_ingested_bars(spark: SparkSession, bars_path: str) -> DataFrame:
    """The current bar per (symbol, date): the highest-ranked appended candidate."""
    if not path_exists(spark, bars_path):
        return spark.createDataFrame([], TABLE_SCHEMA).select(
            "symbol", "date", "open", "high", "low", "close", "volume", "file_id")
    rows = spark.read.schema(TABLE_SCHEMA).parquet(bars_path)
    return winning_bars(rows).select("symbol", "date", "open", "high", "low", "close", "volume", "file_id")


def read_bad_lines(spark: SparkSession, errors_path: str) -> DataFrame:
    """Bad lines seen by the stream, once each however often a batch was replayed."""
    if not path_exists(spark, errors_path):
        return spark.createDataFrame([], ERRORS_SCHEMA).drop("batch_id")
    return spark.read.schema(ERRORS_SCHEMA).parquet(errors_path).drop("batch_id").distinct()


def compact_ingested_bars(spark: SparkSession, bars_path: str, out_path: str) -> None:
    """Write the current view of an ingested bars table to a new folder.

    Appending candidates keeps every micro-batch's rows; from time to time the
    reduced view is written once to ``out_path`` (which must not exist yet),
    and the stream can be pointed at the compact copy. Nothing is removed.
    """
    rows = spark.read.schema(TABLE_SCHEMA).parquet(bars_path)
    (winning_bars(rows).repartitionByRange("symbol", "date").sortWithinPartitions("symbol", "date")
     .write.mode("errorifexists").parquet(out_path))
