"""Readers for the raw input tables (Parquet or headed CSV).

Both readers return DataFrames with exactly the declared schema of
``schemas.SCHEMAS``: columns are cast by name, missing optional columns are
null and a missing key column raises ``MissingColumnError`` before any job runs.
Reading is lazy; filters and column selections applied later reach the scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from merchwatch.session import compile_wide_rows
from merchwatch.sources.csv_report import BOM, EMPTY
from merchwatch.sources.schemas import CSV_HEADERS, REQUIRED, SCHEMAS


class MissingColumnError(ValueError):
    """A required key column is absent from an input file."""


def conform(df: DataFrame, table: str) -> DataFrame:
    """Cast ``df`` by name to the declared schema of ``table``.

    Text columns are cast with ``try_cast`` so a stray physical type never
    aborts a job; absent optional columns become typed nulls.
    """
    schema: T.StructType = SCHEMAS[table]
    present = {c.lower(): c for c in df.columns}
    missing = [c for c in REQUIRED[table] if c.lower() not in present]
    if missing:
        raise MissingColumnError(f"{table}: missing required column(s) {missing}")
    cols = []
    for field in schema.fields:
        src = present.get(field.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif df.schema[src].dataType == field.dataType:
            cols.append(F.col(src).alias(field.name))
        else:
            cols.append(F.col(src).try_cast(field.dataType).alias(field.name))
    return df.select(*cols)


def table_path(data_dir: str, table: str) -> str:
    return os.path.join(data_dir, f"{table}.parquet")


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet`` with the declared schema."""
    return conform(spark.read.parquet(table_path(data_dir, table)), table)


def read_csv_table(spark: SparkSession, path: str, table: str, multi_line: bool = True) -> DataFrame:
    """Read a headed UTF-8 CSV (optional byte-order mark) with original or
    library headers; columns are matched by header, whatever their order.

    Every field is read as text, then cast by name.  An empty field is null, a
    quoted empty one is empty text, and white space stays; ``NA`` stays text too:
    the cleaning functions decide what is missing.  Rows of a feed without
    delivery times count as delivered when their file was last changed.
    ``multi_line`` allows line breaks inside quoted fields, for which a file is
    read by one task; without them, large files are read in parallel.
    """
    raw = (
        spark.read.option("header", True)
        .option("encoding", "UTF-8")
        .option("multiLine", multi_line)
        .option("escape", '"')
        .option("emptyValue", EMPTY)
        .option("inferSchema", False)
        .csv(path)
    )
    renames = CSV_HEADERS.get(table, {})
    cols, names = [], set()
    for c in raw.columns:
        clean = c.lstrip(BOM).strip()
        names.add(renames.get(clean, clean))
        text = F.col(f"`{c}`")
        cols.append(F.when(text == EMPTY, "").otherwise(text).alias(renames.get(clean, clean)))
    if "received_at" in REQUIRED[table] and "received_at" not in names:
        cols.append(F.col("_metadata.file_modification_time").alias("received_at"))
    return conform(raw.select(*cols), table)


@dataclass(frozen=True)
class Inputs:
    """The raw tables of one data folder, read lazily."""

    merchants: DataFrame
    monthly_sales: DataFrame
    customer_mix: DataFrame
    district_rent: DataFrame
    district_flow: DataFrame
    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)


def read_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    """Read the five core input tables of ``data_dir``, in a session that compiles the code for their wide panel."""
    compile_wide_rows(spark)
    return Inputs(
        merchants=read_table(spark, data_dir, "merchants"),
        monthly_sales=read_table(spark, data_dir, "monthly_sales"),
        customer_mix=read_table(spark, data_dir, "customer_mix"),
        district_rent=read_table(spark, data_dir, "district_rent"),
        district_flow=read_table(spark, data_dir, "district_flow"),
        spark=spark,
        data_dir=data_dir,
    )


def read_csv_inputs(spark: SparkSession, folder: str, multi_line: bool = True) -> Inputs:
    """Read the five core input tables from the headed CSV files ``<table>.csv`` in ``folder``."""
    tables = {t: read_csv_table(spark, os.path.join(folder, f"{t}.csv"), t, multi_line) for t in CSV_HEADERS}
    return Inputs(**tables, spark=spark, data_dir=folder)


def read_if_there(spark: SparkSession, path: str) -> DataFrame | None:
    """A stored table, or None if nothing has been stored at the path yet.

    Spark looks for the path, so this holds on any storage that it can read; any other failure is raised.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
