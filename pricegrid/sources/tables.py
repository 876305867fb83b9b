"""Readers for the stored tables, always with a declared schema."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricegrid import schemas

log = logging.getLogger(__name__)


class SchemaMismatch(ValueError):
    """A stored table lacks a required column or stores it with another type."""


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def check_stored_schema(spark: SparkSession, path: str, expected) -> None:
    """Compare the file footer schema with the declared one; raise on a missing or mistyped column."""
    found = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    problems = []
    for field in expected.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(f"column {field.name} is {found[field.name].simpleString()}, expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{path}: " + "; ".join(problems))


def read_table(spark: SparkSession, root: str, name: str, strict: bool = False) -> DataFrame:
    """Read one stored table with its declared schema (footer-checked when ``strict``)."""
    schema = schemas.TABLES[name]
    path = table_path(root, name)
    if strict:
        check_stored_schema(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


def cards(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "cards")


def catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "catalog")


def retailers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "retailers")


def brand_rules(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "brand_rules")


def snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "snapshots")


def match_labels(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "match_labels")


def resolve_source_ids(requested, known_ids: list[str]) -> list[str]:
    """Turn a request into known retailer ids: trimmed, case-insensitive,
    ``all`` for every retailer, unknown ids warned once and skipped, each id once.
    The result keeps the order of ``known_ids`` (the run order)."""
    if requested is None:
        requested = ["all"]
    if isinstance(requested, str):
        requested = [requested]
    by_lower = {k.lower(): k for k in known_ids}
    chosen: set[str] = set()
    warned: set[str] = set()
    for raw in requested:
        token = (raw or "").strip().lower()
        if token == "all":
            chosen.update(known_ids)
        elif token in by_lower:
            chosen.add(by_lower[token])
        elif token not in warned:
            warned.add(token)
            log.warning("unknown retailer id %r skipped", raw)
    return [k for k in known_ids if k in chosen]


def scan_snapshots(spark: SparkSession, root: str, sources=None, retailer_table: DataFrame | None = None) -> DataFrame:
    """Stored listing pages of the requested retailers, all six columns unchanged.

    The retailer list is a small fixed profile table; its ids are read to
    resolve the request, and the selection becomes a pushed-down ``IN`` filter
    on the scan.
    """
    retailer_table = retailer_table if retailer_table is not None else retailers(spark, root)
    known = [r.source_id for r in retailer_table.select("source_id", "run_order").orderBy("run_order").collect()]
    chosen = resolve_source_ids(sources, known)
    return snapshots(spark, root).filter(F.col("source_id").isin(chosen))
