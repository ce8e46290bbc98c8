"""Daily cash totals from a stream of bookings, each day written once.

Bookings arrive roughly by date: none comes more than ``LATE_DAYS`` days after a later-dated one. So a day is closed, and its totals are
written, once a booking arrives that is dated more days ahead than that. Until then, Spark keeps the day's sums and the keys
of its bookings as state, so a booking that arrives again counts once. Bookings without a date go to a table of their own.

The end of the stream closes the remaining days. It is a row of its own, dated far ahead, which arrives after all bookings.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kapflow.functions.codes import sum0
from kapflow.session import shared_dir
from kapflow.sources.tables import SCHEMAS, stream_source

S = "statement_id"
LATE_DAYS = 31
END = datetime.date(9999, 12, 31)
DAYS_SCHEMA = "statement_id bigint, value_date date, currency string, received double, paid double, bookings bigint"


def day_totals(bookings: DataFrame, late_days: int = LATE_DAYS) -> DataFrame:
    """Money received and paid per statement, date and currency; ``bookings`` have a date and may repeat."""
    # A day equal to the watermark counts as closed, so it has to stay one day further behind.
    dated = (bookings.withColumn("day", F.timestamp_seconds(F.unix_date("value_date").cast("bigint") * 86400))
             .withWatermark("day", f"{late_days + 1} days").dropDuplicates([S, "line_no", "day"]))
    amount = F.col("amount")
    return (dated.groupBy(S, "day", "value_date", "currency")
            .agg(sum0(F.when(amount > 0, amount)).alias("received"), sum0(F.when(amount < 0, amount)).alias("paid"), F.count("*").alias("bookings"))
            .drop("day"))


def start_cash_days(spark: SparkSession, source_dir: str, out: str, file_glob: str = "*.parquet",
                    files_per_batch: int | None = None, available_now: bool = True) -> list[StreamingQuery]:
    """Start to write closed days to ``<out>/days`` and bookings without a date to ``<out>/undated``.

    Progress is kept in ``out`` too, so a restart with the same folder goes on where the last run stopped.
    """
    schema = SCHEMAS["cash_ledger"]
    spark.createDataFrame([], schema).write.mode("append").parquet(f"{out}/end")

    def arriving(folder: str, pattern: str) -> DataFrame:
        reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(folder).filter(F.coalesce(~F.col("currency").contains("Total"), F.lit(True)))

    def write(rows: DataFrame, name: str) -> StreamingQuery:
        writer = rows.writeStream.format("parquet").option("checkpointLocation", f"{out}/progress/{name}")
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start(f"{out}/{name}")

    bookings = arriving(source_dir, file_glob)
    dated = bookings.filter("value_date is not null").unionByName(arriving(f"{out}/end", "*.parquet"))
    return [write(day_totals(dated), "days"), write(bookings.filter("value_date is null"), "undated")]


def end_cash_days(spark: SparkSession, out: str) -> None:
    """Mark the end of the stream: the next run closes all days. Call it after a run has taken in all bookings."""
    spark.createDataFrame([(None, None, None, None, END, None, None)], SCHEMAS["cash_ledger"]).write.mode("append").parquet(f"{out}/end")


def read_cash_days(spark: SparkSession, out: str) -> DataFrame:
    """The days closed so far."""
    return spark.read.schema(DAYS_SCHEMA).parquet(f"{out}/days")


def cash_day_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream ``cash_ledger`` from ``folder`` to its end; returns the table of daily totals."""
    out = shared_dir(spark, "kapflow", "cash_day_stream", fresh=True)
    source, pattern = stream_source(spark, folder, "cash_ledger")
    for last in (False, True):
        if last:
            end_cash_days(spark, out)
        for query in start_cash_days(spark, source, out, file_glob=pattern):
            query.awaitTermination()
    return read_cash_days(spark, out)
