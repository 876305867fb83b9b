"""Card extraction from stored listing pages, as one distributed job.

Pages are parsed in the Python workers with ``mapInArrow``: each task reads a
split of the page table, and every page becomes its cards (or one reject row)
in the same pass. Filters on retailer and page number are applied before the
Python step, so they reach the Parquet scan; only the columns the parser needs
cross into Python.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricegrid.operators.parallel import spread_if_narrow
from pricegrid.schemas import EXTRACTION_OUTPUT

MISSING_HTML = "page html is missing"  # the reason of a page without markup
MEGA_PAGE_CAP = 50
# Pages are large rows (tens of KB); keep the Arrow batches handed to Python small.
PAGES_PER_BATCH = 256

PAGE_YIELD = "snapshot_id bigint, source_id string, page_no int, readable boolean, has_container boolean, cards int"

_shipped: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in local Python workers (once per context).

    A cluster job ships the package with ``--py-files``; only a local session,
    whose workers are processes on this machine, gets it zipped here.
    """
    sc = spark.sparkContext
    if id(sc) in _shipped or not sc.master.startswith("local"):
        return
    pkg_dir = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out_dir = tempfile.mkdtemp(prefix="pricegrid-pkg-")
    archive = os.path.join(out_dir, "pricegrid.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for base, _dirs, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(base, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    _shipped.add(id(sc))


def _limit_batches(spark: SparkSession) -> None:
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if int(spark.conf.get(key, "10000")) > PAGES_PER_BATCH:
        spark.conf.set(key, str(PAGES_PER_BATCH))


def _extract_batches(batches):
    from pricegrid.functions.html_cards import read_page

    names = [f.name for f in EXTRACTION_OUTPUT.fields]
    schema = pa.schema(
        [
            ("snapshot_id", pa.int64()),
            ("source_id", pa.string()),
            ("captured_at", pa.timestamp("us")),
            ("page_no", pa.int32()),
            ("page_url", pa.string()),
            ("card_pos", pa.int32()),
            ("name", pa.string()),
            ("href", pa.string()),
            ("price_text", pa.string()),
            ("list_price_text", pa.string()),
            ("promo_parts", pa.list_(pa.string())),
            ("note_text", pa.string()),
            ("unit_text", pa.string()),
            ("reason", pa.string()),
        ]
    )
    for batch in batches:
        out = []
        for page in batch.to_pylist():
            base = {k: page[k] for k in ("snapshot_id", "source_id", "captured_at", "page_no", "page_url")}
            if page["html"] is None:
                out.append({**base, "reason": MISSING_HTML})
                continue
            try:
                found, cards = read_page(page["source_id"], page["html"])
            except Exception as exc:
                out.append({**base, "reason": f"page could not be parsed: {type(exc).__name__}"})
                continue
            if not found:
                out.append({**base, "reason": "product container not found"})
                continue
            for pos, card in enumerate(cards, start=1):
                if "error" in card:
                    out.append({**base, "card_pos": pos, "reason": card["error"]})
                else:
                    out.append({**base, "card_pos": pos, **card, "reason": None})
        if out:
            yield pa.RecordBatch.from_pylist([{n: r.get(n) for n in names} for r in out], schema=schema)


def _yield_batches(batches):
    from pricegrid.functions.html_cards import read_page

    schema = pa.schema(
        [
            ("snapshot_id", pa.int64()),
            ("source_id", pa.string()),
            ("page_no", pa.int32()),
            ("readable", pa.bool_()),
            ("has_container", pa.bool_()),
            ("cards", pa.int32()),
        ]
    )
    for batch in batches:
        out = []
        for page in batch.to_pylist():
            readable = page["html"] is not None
            found, cards = read_page(page["source_id"], page["html"]) if readable else (False, [])
            readable_cards = sum(1 for c in cards if "error" not in c)
            counted = readable_cards if (page["source_id"] != "mega" or (page["page_no"] or 0) <= page["cap"]) else 0
            out.append(
                {
                    "snapshot_id": page["snapshot_id"],
                    "source_id": page["source_id"],
                    "page_no": page["page_no"],
                    "readable": readable,
                    "has_container": bool(found),
                    "cards": counted,
                }
            )
        if out:
            yield pa.RecordBatch.from_pylist(out, schema=schema)


def select_pages(snapshots: DataFrame, sources=None, max_pages: int = MEGA_PAGE_CAP) -> DataFrame:
    """Pages of known layouts (optionally only ``sources``), mega capped at ``max_pages``."""
    from pricegrid.functions.html_cards import LAYOUTS

    wanted = list(LAYOUTS) if sources is None else [s for s in sources if s in LAYOUTS]
    pages = snapshots.filter(F.col("source_id").isin(wanted))
    return pages.filter((F.col("source_id") != "mega") | (F.col("page_no") <= max_pages))


def extract_pages(snapshots: DataFrame, sources=None, max_pages: int = MEGA_PAGE_CAP) -> DataFrame:
    """Cards and page rejects of the selected pages (``reason`` NULL on cards)."""
    spark = snapshots.sparkSession
    ship_package(spark)
    _limit_batches(spark)
    pages = select_pages(snapshots, sources, max_pages).select(
        "snapshot_id", "source_id", "captured_at", "page_no", "page_url", "html"
    )
    if not pages.isStreaming:
        pages = spread_if_narrow(pages)
    return pages.mapInArrow(_extract_batches, EXTRACTION_OUTPUT)


def extract_cards(snapshots: DataFrame, sources=None, max_pages: int = MEGA_PAGE_CAP) -> DataFrame:
    """One row per card found on the selected pages."""
    return extract_pages(snapshots, sources, max_pages).filter(F.col("reason").isNull()).drop("reason")


def page_yield(snapshots: DataFrame, max_pages: int = MEGA_PAGE_CAP) -> DataFrame:
    """Per stored page: readable, container found, and cards the extraction yields."""
    spark = snapshots.sparkSession
    ship_package(spark)
    _limit_batches(spark)
    pages = spread_if_narrow(snapshots.select("snapshot_id", "source_id", "page_no", "html", F.lit(max_pages).alias("cap")))
    return pages.mapInArrow(_yield_batches, PAGE_YIELD)


CARD_FIELDS = ["snapshot_id", "card_pos", "name", "href", "price_text", "list_price_text", "promo_parts", "note_text", "unit_text"]


def extract_bhx_cards(snapshots: DataFrame) -> DataFrame:
    """Cards of stored bhx pages (inside the first product grid)."""
    return extract_cards(snapshots, ["bhx"]).select(*CARD_FIELDS)


def extract_mega_cards(snapshots: DataFrame, max_pages: int = MEGA_PAGE_CAP) -> DataFrame:
    """Cards of stored mega pages up to ``max_pages``, without de-duplication across pages."""
    return extract_cards(snapshots, ["mega"], max_pages).select(*CARD_FIELDS)


def extract_lotte_cards(snapshots: DataFrame) -> DataFrame:
    """schema.org product items of stored lotte pages, with the fallback price location."""
    return extract_cards(snapshots, ["lotte"]).select(*CARD_FIELDS)


def extract_kingfood_cards(snapshots: DataFrame) -> DataFrame:
    """Product anchors of stored kingfood pages, with their three promotion fragments."""
    return extract_cards(snapshots, ["kingfood"]).select(*CARD_FIELDS)


def extract_coop_cards(snapshots: DataFrame) -> DataFrame:
    """Result cards of stored coop pages, with the unit label and savings fragment."""
    return extract_cards(snapshots, ["coop"]).select(*CARD_FIELDS)
