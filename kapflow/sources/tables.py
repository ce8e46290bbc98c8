"""The input tables, read lazily from one folder of Parquet files.

``statement_lines`` holds delivered CSV statements line by line;
``trade_ledger`` and ``cash_ledger`` hold statements that arrive already typed;
``statement_catalog`` registers every statement; ``fx_rates`` holds daily
reference rates in units of currency per 1 EUR. Each table is read with its
declared schema, so scans prune columns and push filters into Parquet.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "statement_lines": "statement_id bigint, line_no bigint, line string",
    "trade_ledger": (
        "statement_id bigint, line_no bigint, row_kind string, asset_category string, currency string, "
        "symbol string, trade_ts timestamp_ntz, quantity bigint, trade_price double, comm_fee double, "
        "basis double, realized_pl double, code string"
    ),
    "cash_ledger": (
        "statement_id bigint, line_no bigint, section string, currency string, value_date date, "
        "description string, amount double"
    ),
    "fx_rates": "currency string, rate_date date, rate double",
    "statement_catalog": (
        "statement_id bigint, account_ref string, tax_year int, period_start date, period_end date, "
        "source string, format_version string, file_path string, received_at timestamp_ntz"
    ),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


# Tables keyed by (statement_id, line_no); a small scan of them is spread on that key.
LINE_KEYED = ("statement_lines", "trade_ledger", "cash_ledger")


def spread(df: DataFrame, keys: list[str]) -> DataFrame:
    """Hash-spread a scan that yields fewer splits than the session has cores.

    A large input already has many splits and is left alone, so this costs
    nothing at scale. A small file (one or two row groups) would otherwise run
    its parsing in one or two tasks. The hash key is deterministic, so a retried
    task sees the same rows, and it is the key that repeat removal groups on.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, *keys)
    return df


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
    if name in LINE_KEYED:
        df = spread(df, ["statement_id", "line_no"])
    return df


@dataclass
class LedgerTables:
    statement_lines: DataFrame
    trade_ledger: DataFrame
    cash_ledger: DataFrame
    fx_rates: DataFrame
    statement_catalog: DataFrame


def stream_source(spark: SparkSession, folder: str, name: str) -> tuple[str, str]:
    """(folder, file pattern) from which a stream reads all files of a table.

    A table stored as a folder of part files is streamed from that folder. Streams
    refuse the path of a single file, so such a table is picked by name from its
    parent. A missing table raises an error instead of streaming nothing.
    """
    path = table_path(folder, name)
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(place):
        raise FileNotFoundError(path)
    return (path, "*.parquet") if files.getFileStatus(place).isDirectory() else (folder, f"{name}.parquet")


def load_tables(spark: SparkSession, folder: str) -> LedgerTables:
    return LedgerTables(**{name: read_table(spark, folder, name) for name in SCHEMAS})
