"""Publishing and maintaining the catalog: exports, daily appends, the
current-state table, identity backfills and incremental page builds.

Every job that writes is idempotent: it replaces exactly the partitions or
run folders it owns, so rerunning it after a stop leaves the same table.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricegrid.functions import text as T
from pricegrid.operators import daily_prices as D
from pricegrid.operators import enrich as E
from pricegrid.operators import extract as X
from pricegrid.operators.brands import tag_brands
from pricegrid.operators.parallel import checkpoint
from pricegrid.operators.profiles import with_profiles
from pricegrid.plans.catalog_build import build_catalog_from_cards
from pricegrid.operators.catalog import listings_from_pages, title_dictionary
from pricegrid.schemas import LISTING_COLUMNS
from pricegrid.session import work_path
from pricegrid.sinks import csv as S
from pricegrid.sinks import fs, versions
from pricegrid.sources import tables


def write_catalog_csv(spark: SparkSession, root: str, run_date: dt.date | None = None) -> DataFrame:
    """Write the catalog as the unified export (replacing any earlier one) and read it back."""
    path = S.write_catalog_csv(tables.catalog(spark, root), work_path(spark, "catalog-export"), run_date)
    return S.read_export(spark, path)


def export_source_csvs(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """One export per retailer and crawl date; returns what was written."""
    cat = with_profiles(tables.catalog(spark, root), tables.retailers(spark, root), key="source", by="source_label")
    cat = cat.filter("r_known").withColumn("source_id", F.col("r_source_id"))
    return S.write_source_csvs(cat.select(*LISTING_COLUMNS, "source_id"), folder or work_path(spark, "retailer-exports"))


def publish_catalog(catalog: DataFrame, table: str) -> None:
    """Put a catalog into the published table, replacing only the crawl dates present.

    The current version is partitioned by crawl date; adaptive execution
    splits a large date over several tasks.
    """
    spark = catalog.sparkSession
    rows = catalog.select(*LISTING_COLUMNS).hint("rebalance", "crawl_date")
    version = versions.current(spark, table)
    if version is None:
        versions.write(rows, table, "crawl_date")
    else:
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("crawl_date").parquet(version)


def read_published(spark: SparkSession, table: str) -> DataFrame:
    """The published catalog as the last append or identity rewrite left it."""
    return versions.read(spark, table).select(*LISTING_COLUMNS)


def append_daily_catalog(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Add listings built from landed cards to the published catalog, replacing their crawl dates only.

    Each crawl date holds either its old or its new rows, never a mix, and a
    rerun writes the same partitions again.
    """
    if table is None:
        table = work_path(spark, "published-catalog")
        publish_catalog(tables.catalog(spark, root), table)
    new = build_catalog_from_cards(spark, root).drop("card_id")
    publish_catalog(new, table)
    return read_published(spark, table)


LATEST_STATE = (
    "source string, code string, first_seen date, last_seen date, seen_dates array<date>, "
    "name string, price bigint, price_after_promotion bigint"
)


def latest_state_of(batch: DataFrame) -> DataFrame:
    """A catalog batch in current-state form (one row per source and code)."""
    return batch.groupBy("source", "code").agg(
        F.min("crawl_date").alias("first_seen"),
        F.max("crawl_date").alias("last_seen"),
        F.array_sort(F.collect_set("crawl_date")).alias("seen_dates"),
        F.max(F.struct("crawl_date", "name", "price", "price_after_promotion")).alias("__last"),
    ).select(
        "source", "code", "first_seen", "last_seen", "seen_dates",
        F.col("__last.name").alias("name"), F.col("__last.price").alias("price"),
        F.col("__last.price_after_promotion").alias("price_after_promotion"),
    )


def merge_latest(state: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a catalog batch into the current-state table by (source, code).

    The state keeps the set of crawl dates seen, so merging is associative and
    idempotent: a replayed batch changes nothing and merging batches one by one
    equals computing over their union. The latest row wins on (date, name,
    price, displayed price), a deterministic choice among same-day rows.
    """
    both = state.unionByName(latest_state_of(batch))
    return both.groupBy("source", "code").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("seen_dates")))).alias("seen_dates"),
        F.max(F.struct("last_seen", "name", "price", "price_after_promotion")).alias("__last"),
    ).select(
        "source", "code", "first_seen", "last_seen", "seen_dates",
        F.col("__last.name").alias("name"), F.col("__last.price").alias("price"),
        F.col("__last.price_after_promotion").alias("price_after_promotion"),
    )


def upsert_latest_listings(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Merge the catalog into the stored current-state table ``table`` (a new one by default) and return it."""
    table = table or work_path(spark, "latest-listings")
    state = versions.read(spark, table)
    if state is None:
        state = spark.createDataFrame([], LATEST_STATE)
    versions.write(merge_latest(state, tables.catalog(spark, root)), table)
    return versions.read(spark, table).select(
        "source", "code", "first_seen", "last_seen", F.size("seen_dates").cast("bigint").alias("days_seen"),
        "name", "price", "price_after_promotion",
    )


def listing_price_history(spark: SparkSession, root: str, table: str | None = None, dates: list[dt.date] | None = None) -> DataFrame:
    """Each listing's history as intervals of constant price, merged into the stored history ``table``.

    ``dates`` names the crawl dates that arrived since the last run (all by
    default). Closed intervals stay as stored, except those of a listing that a late date reaches.
    """
    table = table or work_path(spark, "price-history")
    observed = D.daily_prices(tables.catalog(spark, root))
    history = versions.read(spark, table)
    if history is None:
        history = D.price_intervals(observed)
    else:
        history = D.merge_price_history(history, observed if dates is None else observed.filter(F.col("crawl_date").isin(dates)), observed)
    versions.write(history.select("source", "code", "valid_from", "valid_to", "price", "observations", "is_current"), table)
    return versions.read(spark, table)


def _rederived(catalog: DataFrame, retailers: DataFrame, rules: DataFrame, keep_unknown: bool = False) -> DataFrame:
    cat = with_profiles(catalog.withColumn("name", T.col_or_empty("name")), retailers, key="source", by="source_label")
    if not keep_unknown:
        cat = cat.filter("r_known")
    cat = tag_brands(cat, rules)
    cat = E.restrict_pack_sizes(E.extract_pack_sizes(E.extract_capacities(cat)))
    cat = E.normalize_titles(cat).withColumn("new_product_key", T.product_key("brand", "capacity", "packing"))
    return cat.withColumn("new_brand", F.col("brand")).withColumn(
        "new_code", T.listing_code("r_code_prefix", "new_product_key", "normalized_name")
    )


def rederive_catalog_identity(spark: SparkSession, root: str, published: str | None = None) -> DataFrame:
    """Old and recomputed identity of every (source, code, title) of the catalog.

    The published catalog (``published``, or a fresh copy of the stored one)
    is also rewritten with the new identities as one atomic new version.
    """
    retailers, rules = tables.retailers(spark, root), tables.brand_rules(spark, root)
    if published is None:
        published = work_path(spark, "published-catalog")
        publish_catalog(tables.catalog(spark, root), published)
    rewrite_catalog_identities(spark, published, retailers, rules)
    cat = _rederived(tables.catalog(spark, root), retailers, rules)
    return cat.groupBy("source", "code", "name", "new_brand", "new_product_key", "new_code").agg(F.count(F.lit(1)).alias("rows")).select(
        "source", "code", "name", "new_brand", "new_product_key", "new_code", (F.col("new_code") != F.col("code")).alias("changed"), "rows"
    )


def rewrite_catalog_identities(spark: SparkSession, catalog_table: str, retailers: DataFrame, rules: DataFrame) -> str:
    """Rewrite a published catalog with recomputed identities as a new version.

    Readers see the old catalog or the new one, never a half-written one, and
    later daily appends go to the new version.
    Returns the new version's folder.
    """
    cat = read_published(spark, catalog_table).withColumnRenamed("brand", "old_brand").withColumnRenamed(
        "product_key", "old_product_key"
    ).withColumnRenamed("code", "old_code").withColumnRenamed("normalized_name", "old_normalized_name").withColumnRenamed(
        "capacity", "old_capacity"
    ).withColumnRenamed("packing", "old_packing")
    fresh = _rederived(cat, retailers, rules, keep_unknown=True)
    known = F.col("r_known")
    fresh = fresh.select(
        *[
            F.when(known, F.col(new)).otherwise(F.col(old)).alias(out)
            for out, new, old in (
                ("brand", "new_brand", "old_brand"),
                ("product_key", "new_product_key", "old_product_key"),
                ("code", "new_code", "old_code"),
                ("normalized_name", "normalized_name", "old_normalized_name"),
                ("capacity", "capacity", "old_capacity"),
                ("packing", "packing", "old_packing"),
            )
        ],
        *[c for c in LISTING_COLUMNS if c not in ("brand", "product_key", "code", "normalized_name", "capacity", "packing")],
    )
    return versions.write(fresh.select(*LISTING_COLUMNS).hint("rebalance", "crawl_date"), catalog_table, "crawl_date")


def incremental_build(spark: SparkSession, pages: DataFrame, state_dir: str, retailers: DataFrame, rules: DataFrame) -> int:
    """Process the pages of ``pages`` not processed by an earlier run; returns the run number.

    Listings of run n go to ``listings/run=n`` and unreadable pages to
    ``quarantine/run=n``; the processed page ids are recorded in
    ``processed/run=n`` only after both are written. A run stopped midway has
    no record, so the next run takes the same number, reprocesses the same
    pages and replaces the half-written folders: nothing is lost or counted twice.
    """
    processed_dir = os.path.join(state_dir, "processed")
    done_runs = [
        int(d[len("run="):])
        for d in fs.list_names(spark, processed_dir, dirs_only=True)
        if d.startswith("run=") and d[len("run="):].isdigit() and fs.exists(spark, os.path.join(processed_dir, d, "_SUCCESS"))
    ]
    run = max(done_runs, default=0) + 1
    # Ids first, so that only new pages' markup is read and pages without cards are recorded too.
    new = X.select_pages(pages).select("snapshot_id").distinct()
    if done_runs:
        seen = spark.read.parquet(*[os.path.join(processed_dir, f"run={r}") for r in done_runs]).select("snapshot_id")
        new = new.join(seen, "snapshot_id", "left_anti")
    selected = os.path.join(state_dir, "selected", f"run={run}")
    new.write.mode("overwrite").parquet(selected)
    new = spark.read.parquet(selected)
    todo = pages.join(new, "snapshot_id", "left_semi")
    extracted = checkpoint(X.extract_pages(todo))
    extracted.filter(F.col("reason").isNotNull()).select("snapshot_id", "source_id", "page_no", "card_pos", "reason").write.mode(
        "overwrite"
    ).parquet(os.path.join(state_dir, "quarantine", f"run={run}"))
    titles = title_dictionary(extracted.filter(F.col("reason").isNull()), rules)
    listings_from_pages(extracted, retailers, rules, titles=titles).write.mode("overwrite").parquet(os.path.join(state_dir, "listings", f"run={run}"))
    new.write.mode("overwrite").parquet(os.path.join(processed_dir, f"run={run}"))
    return run


def incremental_catalog_build(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Build listings from stored pages in arrival batches (one per capture month), each page once."""
    state_dir = state_dir or work_path(spark, "incremental-build")
    snaps = tables.snapshots(spark, root)
    retailers, rules = tables.retailers(spark, root), tables.brand_rules(spark, root)
    months = [r.m for r in snaps.select(F.date_trunc("month", "captured_at").alias("m")).distinct().orderBy("m").collect()]
    for month in months:
        incremental_build(spark, snaps.filter(F.date_trunc("month", "captured_at") == F.lit(month)), state_dir, retailers, rules)
    # A replayed arrival changes nothing: every page in it is already recorded.
    incremental_build(spark, snaps, state_dir, retailers, rules)
    return read_incremental_listings(spark, state_dir)


def read_incremental_listings(spark: SparkSession, state_dir: str) -> DataFrame:
    """Listings of every recorded run (a run without its processed record is not yet visible)."""
    processed_dir = os.path.join(state_dir, "processed")
    runs = [
        d
        for d in fs.list_names(spark, processed_dir, dirs_only=True)
        if d.startswith("run=") and d[len("run="):].isdigit() and fs.exists(spark, os.path.join(processed_dir, d, "_SUCCESS"))
    ]
    return spark.read.parquet(*[os.path.join(state_dir, "listings", r) for r in runs]).select("snapshot_id", *LISTING_COLUMNS)
