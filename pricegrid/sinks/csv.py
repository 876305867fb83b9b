"""CSV exports of listing tables.

An export is written by all tasks in parallel as a folder of part files,
each a complete CSV with a byte-order mark and the header (CRLF lines,
minimal quoting, doubled quotes, empty and NULL both written as nothing),
so any reader that takes the folder as one table reads it whole.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from pricegrid.schemas import LISTING_COLUMNS
from pricegrid.sinks import fs

BOM = "﻿"
EXPORT_SCHEMA = StructType([StructField(c, StringType(), True) for c in LISTING_COLUMNS])


def _as_export_text(listings: DataFrame) -> DataFrame:
    cols = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in LISTING_COLUMNS]
    cols[LISTING_COLUMNS.index("crawl_date")] = F.coalesce(F.date_format("crawl_date", "yyyy-MM-dd"), F.lit("")).alias("crawl_date")
    out = listings.select(*cols)
    return out.withColumnRenamed(LISTING_COLUMNS[0], BOM + LISTING_COLUMNS[0])


def _csv_writer(df: DataFrame):
    return (
        df.write.option("header", True)
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("emptyValue", "")
        .option("nullValue", "")
        .option("lineSep", "\r\n")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )


def catalog_export_name(run_date: dt.date | None = None) -> str:
    return f"all_beer_prices_{(run_date or dt.date.today()):%Y%m%d}.csv"


def write_catalog_csv(listings: DataFrame, folder: str, run_date: dt.date | None = None, single_file: bool = False) -> str:
    """Write (replacing) the unified export ``all_beer_prices_YYYYMMDD.csv`` under ``folder``.

    An empty input still writes a header. ``single_file`` funnels the export
    through one task and is meant for small exports only.
    """
    path = os.path.join(folder, catalog_export_name(run_date))
    out = _as_export_text(listings)
    if single_file:
        out = out.coalesce(1)
    _csv_writer(out).mode("overwrite").csv(path)
    if not any(f.endswith(".csv") for f in fs.list_names(listings.sparkSession, path)):
        _csv_writer(listings.sparkSession.createDataFrame([], out.schema).coalesce(1)).mode("overwrite").csv(path)
    return path


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """An export read back: every column text, empty fields as ''."""
    df = (
        spark.read.schema(EXPORT_SCHEMA)
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in LISTING_COLUMNS])


def export_name_column(source_id_col: str = "source_id") -> F.Column:
    return F.concat(F.col(source_id_col), F.lit("_beer_prices_"), F.date_format("crawl_date", "yyyyMMdd"), F.lit(".csv"))


ROWS_PER_FILE = 1_000_000  # a larger export has several part files


def write_source_csvs(listings: DataFrame, folder: str, source_id_col: str = "source_id") -> DataFrame:
    """One export per (retailer, crawl date) with rows, named ``<source_id>_beer_prices_YYYYMMDD.csv``.

    All exports are written to a staging folder at once, where adaptive execution
    splits a large one over several tasks, and then take their names in
    ``folder``. An earlier export of the same name moves to
    ``_replaced/<run>``; others stay as they are.
    Returns (source_id, crawl_date, file_name, rows) of the exports written.
    """
    spark = listings.sparkSession
    keyed = listings.withColumn("export", export_name_column(source_id_col))
    report = keyed.groupBy(F.col(source_id_col).alias("source_id"), "crawl_date", F.col("export").alias("file_name")).agg(
        F.count(F.lit(1)).alias("rows")
    ).checkpoint(eager=True)
    body = keyed.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in LISTING_COLUMNS], "export")
    body = body.withColumn("crawl_date", F.coalesce(F.date_format(F.col("crawl_date").cast("date"), "yyyy-MM-dd"), F.lit("")))
    body = body.withColumnRenamed(LISTING_COLUMNS[0], BOM + LISTING_COLUMNS[0]).hint("rebalance", "export")
    run = uuid.uuid4().hex[:12]
    staging = os.path.join(folder, "_staging", run)
    _csv_writer(body).option("maxRecordsPerFile", ROWS_PER_FILE).partitionBy("export").csv(staging)
    for written in fs.list_names(spark, staging, dirs_only=True):
        name = unquote(written.removeprefix("export="))
        target = os.path.join(folder, name)
        if fs.exists(spark, target):
            fs.rename(spark, target, os.path.join(folder, "_replaced", run, name))
        fs.rename(spark, os.path.join(staging, written), target)
    return report
