"""Continuous ingestion of delivered CSV statements.

Statement lines arrive as Parquet files in which every statement is complete
(all its lines land together). Each micro-batch is parsed exactly like the
batch ingestion (``kapflow.operators.ingest``) and added to the typed table. A batch
replayed after a failure adds the same rows again; readers take each line once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kapflow.operators.ingest import PARSED_SCHEMA, ParsedStatements, parse_statements
from kapflow.session import shared_dir
from kapflow.sources.tables import SCHEMAS, stream_source


def start_statement_ingest(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                           file_glob: str = "*.parquet", files_per_batch: int | None = None,
                           available_now: bool = True):
    """Start the stream; returns the ``StreamingQuery``.

    ``available_now`` processes what has landed and stops, which suits
    scheduled runs; otherwise the query keeps polling ``source_dir``.
    """
    reader = (spark.readStream.schema(SCHEMAS["statement_lines"])
              .option("pathGlobFilter", file_glob))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    lines = reader.parquet(source_dir)

    # The table can be read before anything has arrived.
    spark.createDataFrame([], PARSED_SCHEMA).write.mode("append").parquet(table_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parse_statements(batch).write.mode("append").parquet(table_dir)

    writer = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_ingested(spark: SparkSession, table_dir: str) -> ParsedStatements:
    """The typed table as far as it has arrived."""
    return ParsedStatements(spark.read.schema(PARSED_SCHEMA).parquet(table_dir).dropDuplicates(["statement_id", "line_no"]))


def ingest_statement_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream ``statement_lines`` from ``folder`` into a typed trade table; returns the table."""
    run = shared_dir(spark, "kapflow", "statement_stream", fresh=True)
    source, pattern = stream_source(spark, folder, "statement_lines")
    query = start_statement_ingest(spark, source, f"{run}/table", f"{run}/checkpoint", file_glob=pattern)
    query.awaitTermination()
    return read_ingested(spark, f"{run}/table").trades
