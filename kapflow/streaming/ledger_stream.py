"""Per-asset realized P/L kept up to date as trade ledger rows arrive.

Rows may arrive more than once and in any order; a statement's SubTotal rows
may come before or after its trades. The stream drops repeats by
(statement_id, line_no) with checkpointed state, then writes, per micro-batch,
partial sums per statement, category, currency and trade date with the batch's number. A batch replayed after a failure
adds the same sums again, and the report takes each once. Every category is kept, even without P/L, because the
categories of all rows decide how asset labels split. The report adds up the
partials, converts them and applies the split only when it is read, so a late
rate or SubTotal row still counts for earlier trades.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kapflow.functions.codes import gain_part, loss_part
from kapflow.operators.fx import RateBook, to_eur
from kapflow.operators.trades import pl_by_asset, pl_by_currency_asset
from kapflow.session import shared_dir
from kapflow.sources.tables import SCHEMAS, read_table, stream_source

S = "statement_id"
PARTIAL_SCHEMA = ("statement_id bigint, asset_category string, currency string, trade_date date, "
                  "profit double, loss double, n bigint, batch bigint")


def partial_sums(rows: DataFrame) -> DataFrame:
    """Gains and losses of realized Data rows in their currency, per category and day; all categories kept."""
    pl = F.when(F.col("row_kind") == "Data", F.col("realized_pl"))
    return rows.groupBy(S, "asset_category", "currency", F.to_date("trade_ts").alias("trade_date")).agg(
        F.sum(gain_part(pl)).alias("profit"), F.sum(loss_part(pl)).alias("loss"), F.count(pl).alias("n"))


def start_realized_pl(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                      file_glob: str = "*.parquet", files_per_batch: int | None = None,
                      available_now: bool = True):
    reader = spark.readStream.schema(SCHEMAS["trade_ledger"]).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    rows = reader.parquet(source_dir).dropDuplicates([S, "line_no"])

    # The table can be read before anything has arrived.
    spark.createDataFrame([], PARTIAL_SCHEMA).write.mode("append").parquet(table_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        partial_sums(batch).withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(table_dir)

    writer = rows.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def realized_pl_report(spark: SparkSession, table_dir: str, fx_rates: DataFrame) -> DataFrame:
    """pl_by_asset over every row that has arrived so far, at the given rates."""
    parts = spark.read.schema(PARTIAL_SCHEMA).parquet(table_dir).dropDuplicates(["batch", S, "asset_category", "currency", "trade_date"])
    rated = RateBook(fx_rates).convert(parts.filter(F.col("n") > 0), "currency", "trade_date")
    profit, loss, rate = F.col("profit"), F.col("loss"), F.col("rate")
    converted = rated.withColumns({
        "realized_pl": profit + loss, "pl_eur": to_eur(profit + loss, rate),
        "profit_eur": to_eur(profit, rate), "loss_eur": to_eur(loss, rate)})
    return pl_by_asset(pl_by_currency_asset(converted, parts.select(S, "asset_category")))


def realized_pl_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream ``trade_ledger`` from ``folder``; returns the written per-asset P/L table."""
    run = shared_dir(spark, "kapflow", "realized_pl_stream", fresh=True)
    source, pattern = stream_source(spark, folder, "trade_ledger")
    query = start_realized_pl(spark, source, f"{run}/partials", f"{run}/checkpoint", file_glob=pattern)
    query.awaitTermination()
    realized_pl_report(spark, f"{run}/partials", read_table(spark, folder, "fx_rates")).write.parquet(f"{run}/result")
    return spark.read.schema("statement_id bigint, asset string, realized_pl double, pl_eur double, "
                             "profit_eur double, loss_eur double").parquet(f"{run}/result")
