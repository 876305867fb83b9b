"""Catalog-level DataFrame operators: build, union and count listing tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricegrid.operators import enrich as E
from pricegrid.operators import extract as X
from pricegrid.operators.parallel import checkpoint
from pricegrid.operators.profiles import with_profiles
from pricegrid.schemas import LISTING_COLUMNS


# Title dictionaries are broadcast to the cards only up to this many titles.
MAX_BROADCAST_TITLES = 2_000_000


def title_dictionary(cards: DataFrame, rules: DataFrame) -> DataFrame:
    """The checkpointed title dictionary of ``cards`` (see :func:`enrich.title_dictionary`),
    marked for broadcast when it is proven small enough."""
    titles = checkpoint(E.title_dictionary(cards.select("name"), rules))
    if titles.limit(MAX_BROADCAST_TITLES + 1).count() <= MAX_BROADCAST_TITLES:
        return F.broadcast(titles)
    return titles


def listings_from_pages(pages: DataFrame, retailers: DataFrame, rules: DataFrame, keep=("snapshot_id",), titles: DataFrame | None = None) -> DataFrame:
    """Unified listings of the cards in an extraction output (cards and rejects; rejects dropped).

    With a ``titles`` dictionary the title rules are looked up instead of
    evaluated per card; pass one when the extraction output is stored, so
    reading it twice does not parse pages twice.
    """
    cards = with_profiles(pages.filter(F.col("reason").isNull()), retailers)
    enriched = E.enrich(cards, rules) if titles is None else E.enrich_with_titles(cards, titles)
    return E.conform_listings(enriched, keep=list(keep))


def build_catalog(snapshots: DataFrame, retailers: DataFrame, rules: DataFrame, sources=None, max_pages: int = X.MEGA_PAGE_CAP) -> DataFrame:
    """Stored pages to the unified 16-column listing table, one row per card found."""
    return listings_from_pages(X.extract_pages(snapshots, sources, max_pages), retailers, rules, keep=()).select(*LISTING_COLUMNS)


def union_sources(listings) -> DataFrame:
    """Concatenate listing tables by column name, keeping every duplicate row."""
    frames = [df.select(*[c for c in LISTING_COLUMNS if c in df.columns]) for df in listings]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames).select(*LISTING_COLUMNS)


def count_by_source(listings: DataFrame) -> DataFrame:
    """Rows per source plus an overall total row (source NULL)."""
    return listings.rollup("source").agg(F.count(F.lit(1)).alias("listings"))
