"""Readers for the raw ledger extracts and the budget plan.

Raw extracts keep every ledger column as text, exactly as delivered.  The
readers bind columns by *name* (never by position), require the known
columns, cast them to their raw types and carry any extra columns along.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The ten landed ledger columns and their raw types.
RAW_LEDGER_COLUMNS = (
    ("txn_id", "string"),
    ("txn_date", "string"),
    ("department", "string"),
    ("category", "string"),
    ("vendor", "string"),
    ("amount", "string"),
    ("status", "string"),
    ("memo", "string"),
    ("source_file", "string"),
    ("received_at", "timestamp"),
)
# The seven columns every ledger must have; the landing columns are optional
# for ledgers that did not come through the extract landing zone.
REQUIRED_LEDGER_COLUMNS = ("txn_id", "txn_date", "department", "category", "vendor", "amount", "status")

RAW_BUDGET_COLUMNS = (
    ("budget_id", "string"),
    ("department", "string"),
    ("month", "int"),
    ("year", "int"),
    ("budget_amount", "string"),
)

RAW_LEDGER_SCHEMA = T.StructType(
    [T.StructField(n, T.TimestampType() if t == "timestamp" else T.StringType()) for n, t in RAW_LEDGER_COLUMNS]
)


class MissingColumns(ValueError):
    pass


def conform(df: DataFrame, columns, required=None) -> DataFrame:
    """Select the known columns by name with their raw types, then any extras.

    Known columns that are absent and not required are added as NULL.
    """
    present = {c.lower(): c for c in df.columns}
    required = [n for n, _ in columns] if required is None else list(required)
    missing = [n for n in required if n.lower() not in present]
    if missing:
        raise MissingColumns(f"missing required columns: {missing}")
    known = {n.lower() for n, _ in columns}
    out = []
    for name, typ in columns:
        src = present.get(name.lower())
        c = F.col(f"`{src}`") if src is not None else F.lit(None)
        out.append(c.cast(typ).alias(name))
    extras = [F.col(f"`{c}`") for c in df.columns if c.lower() not in known]
    return df.select(*out, *extras)


def conform_raw_ledger(df: DataFrame) -> DataFrame:
    return conform(df, RAW_LEDGER_COLUMNS, REQUIRED_LEDGER_COLUMNS)


def conform_raw_budget(df: DataFrame) -> DataFrame:
    return conform(df, RAW_BUDGET_COLUMNS, ("department", "month", "year", "budget_amount"))


def _table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_raw_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Raw ledger lines from a Parquet file or folder, conformed by name.

    Rows are not redistributed after the scan: the first shuffle (by
    transaction id, for deduplication) spreads them, and an extra
    round-robin exchange of every raw column costs more than it saves.
    """
    return conform_raw_ledger(spark.read.parquet(path))


def read_budget_plan(spark: SparkSession, path: str) -> DataFrame:
    """Raw budget plan lines from a Parquet file or folder, conformed by name."""
    return conform_raw_budget(spark.read.parquet(path))


def expense_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_ledger(spark, _table_path(data_dir, "expense_lines"))


def expense_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_ledger(spark, _table_path(data_dir, "expense_corrections"))


def budget_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_budget_plan(spark, _table_path(data_dir, "budget_plan"))
