"""Continuous jobs: landed cards and stored pages processed as they arrive.

Every job is a Structured Streaming query with a checkpoint and a
``foreachBatch`` sink that writes each micro-batch into its own folder
(``batch=<id>``), replacing it if the batch is replayed after a stop; with the
source offsets in the checkpoint this gives exactly-once output.

Files may arrive in any order, and no card is ever too old. Repeated deliveries
of a card are identical rows, so they landed on the same day: a micro-batch looks
for its cards only among the recorded ids of its own landing days
(:func:`new_cards`). Where a repeated card cannot change the result (a least
price), nothing is recorded.

Micro-batches without rows write nothing. Each ``*_job`` function starts the query and returns it; the ``(spark, root)``
functions run it to completion over the stored table and read the result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricegrid import schemas
from pricegrid.operators import enrich as E
from pricegrid.operators import extract as X
from pricegrid.operators.profiles import with_profiles
from pricegrid.operators.rejects import split_rejects
from pricegrid.session import work_path
from pricegrid.sinks import fs
from pricegrid.sources import tables

FILES_PER_BATCH = 1000  # a backlog is worked off in micro-batches of so many files


def _batch_path(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch={batch_id}")


def table_stream(spark: SparkSession, path: str, schema) -> DataFrame:
    """A stored table read as a stream: a folder of files, or one file within its folder."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", FILES_PER_BATCH)
    if fs.is_file(spark, path):
        return reader.option("pathGlobFilter", os.path.basename(path.rstrip("/"))).parquet(os.path.dirname(path.rstrip("/")))
    return reader.parquet(path)


def new_cards(batch: DataFrame, batch_id: int, seen: str) -> DataFrame:
    """The cards of a micro-batch that no earlier one had, each once; persisted, for the caller to release.

    Their ids are recorded under ``seen``, by landing day and micro-batch. A
    replayed micro-batch ignores its own record and replaces it.
    """
    spark = batch.sparkSession
    landed_on = F.to_date("ingested_at").alias("landed_on")
    days = [f"landed_on={r.landed_on or '__HIVE_DEFAULT_PARTITION__'}" for r in batch.select(landed_on).distinct().collect()]
    recorded = set(fs.list_names(spark, seen, dirs_only=True))
    earlier = [os.path.join(seen, day) for day in days if day in recorded]
    cards = batch.dropDuplicates(["card_id"])
    if earlier:
        known = spark.read.schema("card_id bigint, landed_on date, batch bigint").option("basePath", seen).parquet(*earlier)
        cards = cards.join(known.filter(F.col("batch") < batch_id).select("card_id"), "card_id", "left_anti")
    cards = cards.persist()
    cards.select("card_id", landed_on, F.lit(batch_id).alias("batch")).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("landed_on", "batch").parquet(seen)
    return cards


def _listings(batch: DataFrame, retailers: DataFrame, rules: DataFrame, quarantine: str | None, batch_id: int, titles: DataFrame | None = None) -> DataFrame:
    kept, rejected = split_rejects(with_profiles(batch, retailers), known="r_known")
    if quarantine:
        rejected.select("card_id", "source_id", "captured_at", "page_no", "card_pos", "reason").write.mode("overwrite").parquet(
            _batch_path(quarantine, batch_id)
        )
    enriched = E.enrich(kept, rules) if titles is None else E.enrich_with_titles(kept, titles)
    return E.conform_listings(enriched, keep=["card_id", "captured_at", "ingested_at"])


# A micro-batch's title dictionary is broadcast only up to this many titles.
MAX_BATCH_TITLES = 1_000_000


def cards_to_listings_job(spark: SparkSession, cards_path: str, retailers: DataFrame, rules: DataFrame, out: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Unified listings of landing cards, late cards included under their own capture date."""
    rules_rows = rules.cache()
    retailers_rows = retailers.cache()

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        # Three jobs read the micro-batch (quarantine, title dictionary,
        # listings): keep it, and its title dictionary, for the batch only.
        batch = new_cards(batch, batch_id, os.path.join(out, "_seen"))
        kept_titles = E.title_dictionary(batch.select("name"), rules_rows).persist()
        titles = kept_titles
        if kept_titles.limit(MAX_BATCH_TITLES + 1).count() <= MAX_BATCH_TITLES:
            titles = F.broadcast(kept_titles)
        listings = _listings(batch, retailers_rows, rules_rows, os.path.join(out, "_quarantine"), batch_id, titles)
        listings.drop("captured_at", "ingested_at").write.mode("overwrite").parquet(_batch_path(os.path.join(out, "listings"), batch_id))
        kept_titles.unpersist()
        batch.unpersist()

    return _start(table_stream(spark, cards_path, schemas.CARDS).writeStream.foreachBatch(write), checkpoint, trigger)


def _start(writer, checkpoint: str, trigger) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(**trigger) if trigger else writer.trigger(availableNow=True)
    return writer.start()


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def _read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    if not any(d.startswith("batch=") for d in fs.list_names(spark, folder, dirs_only=True)):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(folder).drop("batch")


def stream_cards_to_listings(spark: SparkSession, root: str) -> DataFrame:
    """Unified listings of every landed card, built continuously (run to completion over the stored table)."""
    work = work_path(spark, "stream-listings")
    _run(
        cards_to_listings_job(
            spark, tables.table_path(root, "cards"), tables.retailers(spark, root), tables.brand_rules(spark, root), work, os.path.join(work, "_checkpoint")
        )
    )
    cols = ["card_id"] + schemas.LISTING_COLUMNS
    return _read_batches(spark, os.path.join(work, "listings"), "card_id bigint, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.LISTINGS.fields)).select(*cols)


def counts_by_source_job(spark: SparkSession, cards_path: str, retailers: DataFrame, out: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Listings that each micro-batch adds per retailer and capture day; :func:`current_counts` adds them up."""
    known = retailers.select("source_id").cache()

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        cards = new_cards(batch.select("card_id", "source_id", "captured_at", "ingested_at", "error"), batch_id, os.path.join(out, "_seen"))
        counts = cards.filter(F.col("error").isNull()).groupBy("source_id", F.to_date("captured_at").alias("capture_date")).agg(F.count(F.lit(1)).alias("listings"))
        counts.join(known, "source_id", "left_semi").write.mode("overwrite").parquet(_batch_path(out, batch_id))
        cards.unpersist()

    return _start(table_stream(spark, cards_path, schemas.CARDS).writeStream.foreachBatch(write), checkpoint, trigger)


def current_counts(spark: SparkSession, out: str) -> DataFrame:
    """Listings per retailer and capture day over all micro-batches so far."""
    added = _read_batches(spark, out, "source_id string, capture_date date, listings bigint")
    return added.groupBy("source_id", "capture_date").agg(F.sum("listings").alias("listings"))


def stream_counts_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Running listings per retailer and capture day, after every landed card."""
    work = work_path(spark, "stream-counts")
    _run(counts_by_source_job(spark, tables.table_path(root, "cards"), tables.retailers(spark, root), os.path.join(work, "counts"), os.path.join(work, "_checkpoint")))
    return current_counts(spark, os.path.join(work, "counts"))


def daily_offers_job(spark: SparkSession, cards_path: str, retailers: DataFrame, rules: DataFrame, out: str, checkpoint: str, lateness_hours: float = 48.0, trigger=None) -> StreamingQuery:
    """Least on-time offer and listings per (product key, capture day, retailer) of each micro-batch.

    Cards landing more than ``lateness_hours`` after capture are dropped. Least
    prices and counts of micro-batches combine, so nothing is kept as state;
    :func:`daily_min_prices` combines them.
    """
    retailers_rows = retailers.cache()
    rules_rows = rules.cache()
    limit_us = int(lateness_hours * 3.6e9)

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        cards = new_cards(batch, batch_id, os.path.join(out, "_seen"))
        on_time = cards.filter(F.expr("timestampdiff(MICROSECOND, captured_at, ingested_at)") <= F.lit(limit_us))
        kept, _ = split_rejects(with_profiles(on_time, retailers_rows), known="r_known")
        offers = E.conform_listings(E.enrich(kept, rules_rows)).filter(F.col("price_after_promotion") > 0)
        partial = offers.groupBy("product_key", "crawl_date", "source").agg(
            F.min("price_after_promotion").alias("min_price"), F.count(F.lit(1)).alias("listings")
        )
        partial.write.mode("overwrite").parquet(_batch_path(out, batch_id))
        cards.unpersist()

    return _start(table_stream(spark, cards_path, schemas.CARDS).writeStream.foreachBatch(write), checkpoint, trigger)


def daily_min_prices(spark: SparkSession, partials_dir: str) -> DataFrame:
    """Final per (product key, capture day) result from all micro-batches."""
    partial = _read_batches(spark, partials_dir, "product_key string, crawl_date date, source string, min_price bigint, listings bigint")
    by_source = partial.groupBy("product_key", "crawl_date", "source").agg(F.min("min_price").alias("min_price"), F.sum("listings").alias("listings"))
    return by_source.groupBy("product_key", "crawl_date").agg(
        F.min("min_price").alias("min_price"), F.count(F.lit(1)).alias("retailers"), F.sum("listings").alias("listings")
    )


def stream_daily_min_price(spark: SparkSession, root: str, lateness_hours: float = 48.0) -> DataFrame:
    """Each product key's lowest on-time offer per capture day, after every landed card."""
    work = work_path(spark, "stream-daily-min")
    _run(
        daily_offers_job(
            spark, tables.table_path(root, "cards"), tables.retailers(spark, root), tables.brand_rules(spark, root),
            os.path.join(work, "partials"), os.path.join(work, "_checkpoint"), lateness_hours,
        )
    )
    return daily_min_prices(spark, os.path.join(work, "partials"))


ALERT_ROWS = "source string, code string, crawl_date date, prev_price bigint, price bigint, drop_pct double, emitted boolean"
DAILY_STATE = "dates array<date>, prices array<bigint>"


def _drop_alerts_for_listing(threshold: float):
    """The per-listing state function: fold new daily prices into the listing's
    (date -> least price) state and emit its complete current alert list."""
    import pandas as pd

    def update(key, batches, state):
        source, code = key
        daily = {}
        if state.exists:
            dates, prices = state.get
            daily = dict(zip(list(dates), list(prices)))
        for pdf in batches:
            for d, p in zip(pdf["crawl_date"], pdf["price"]):
                if p is None or p <= 0:
                    continue
                daily[d] = min(daily.get(d, p), p)
        ordered = sorted(daily.items())
        state.update(([d for d, _ in ordered], [int(p) for _, p in ordered]))
        rows = []
        for (_, prev), (d, p) in zip(ordered, ordered[1:]):
            pct = (prev - p) * 100.0 / prev
            if pct >= threshold:
                rows.append((source, code, d, int(prev), int(p), float(pct), True))
        # A marker row stands for "this listing's alert list as of now", so an
        # alert superseded by a late card disappears from the final result.
        rows.append((source, code, None, None, None, None, False))
        yield pd.DataFrame(rows, columns=["source", "code", "crawl_date", "prev_price", "price", "drop_pct", "emitted"])

    return update


def price_drop_job(spark: SparkSession, cards_path: str, retailers: DataFrame, rules: DataFrame, out: str, checkpoint: str, threshold: float = 10.0, trigger=None) -> StreamingQuery:
    """Price-drop alerts kept current as cards land.

    Listings are derived from each landing card in the stream itself; each
    listing's daily least prices are its own state (one entry per crawl date,
    so bounded by the calendar), updated by ``applyInPandasWithState``.
    Whenever a micro-batch touches a listing, the listing's complete alert
    list is emitted, so an alert changed by a late card is superseded. A card
    delivered again leaves its day's least price as it is. Each
    micro-batch's emissions go to ``out/alerts/batch=<id>``.
    """
    X.ship_package(spark)
    retailers_rows = retailers.cache()
    rules_rows = rules.cache()
    cards = table_stream(spark, cards_path, schemas.CARDS)
    kept, _ = split_rejects(with_profiles(cards, retailers_rows), known="r_known")
    listings = E.conform_listings(E.enrich(kept, rules_rows)).select("source", "code", "crawl_date", F.col("price_after_promotion").alias("price"))
    alerts = listings.groupBy("source", "code").applyInPandasWithState(
        _drop_alerts_for_listing(threshold), ALERT_ROWS, DAILY_STATE, "update", "NoTimeout"
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("emitted_in", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            _batch_path(os.path.join(out, "alerts"), batch_id)
        )

    return _start(alerts.writeStream.outputMode("update").foreachBatch(write), checkpoint, trigger)


def current_alerts(spark: SparkSession, alerts_dir: str) -> DataFrame:
    """The alert set after the latest emission of every listing."""
    emitted = _read_batches(spark, alerts_dir, ALERT_ROWS + ", emitted_in bigint")
    latest = emitted.groupBy("source", "code").agg(F.max("emitted_in").alias("emitted_in"))
    current = emitted.join(latest, ["source", "code", "emitted_in"]).filter("emitted")
    return current.select("source", "code", "crawl_date", "prev_price", "price", "drop_pct")


def stream_price_drop_alerts(spark: SparkSession, root: str, threshold: float = 10.0) -> DataFrame:
    """The alert set after every landed card has been processed."""
    work = work_path(spark, "stream-drops")
    _run(
        price_drop_job(
            spark, tables.table_path(root, "cards"), tables.retailers(spark, root), tables.brand_rules(spark, root),
            work, os.path.join(work, "_checkpoint"), threshold,
        )
    )
    return current_alerts(spark, os.path.join(work, "alerts"))


def page_ingest_job(spark: SparkSession, snapshots_path: str, out: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Cards of stored pages as they arrive; unreadable pages go to ``out/_quarantine`` with a reason."""
    X.ship_package(spark)
    pages = table_stream(spark, snapshots_path, schemas.SNAPSHOTS)
    extracted = X.extract_pages(pages)

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        batch = batch.persist()
        batch.filter(F.col("reason").isNotNull()).select("snapshot_id", "source_id", "page_no", "card_pos", "reason").write.mode("overwrite").parquet(
            _batch_path(os.path.join(out, "_quarantine"), batch_id)
        )
        batch.filter(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(_batch_path(os.path.join(out, "cards"), batch_id))
        batch.unpersist()

    return _start(extracted.writeStream.foreachBatch(write), checkpoint, trigger)


def ingest_stored_pages_stream(spark: SparkSession, root: str) -> DataFrame:
    """Cards of every stored page, extracted continuously (run to completion over the stored table)."""
    work = work_path(spark, "stream-pages")
    _run(page_ingest_job(spark, tables.table_path(root, "snapshots"), work, os.path.join(work, "_checkpoint")))
    cols = [f.name for f in schemas.EXTRACTED_CARD.fields]
    return _read_batches(spark, os.path.join(work, "cards"), ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.EXTRACTED_CARD.fields)).select(*cols)
