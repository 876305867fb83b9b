"""The scheduled run against one that gets all pages at once, and against plain Python."""

import os

import pytest
from pyspark.sql import functions as F

from pricegrid.plans import daily_update as U
from pricegrid.plans import page_store
from pricegrid.schemas import LISTING_COLUMNS, TABLES
from pricegrid.sinks.releases import Release
from pricegrid.sources import tables


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture(scope="module")
def inputs(spark, sf0001):
    return tables.retailers(spark, sf0001), tables.brand_rules(spark, sf0001)


@pytest.fixture(scope="module")
def at_once(spark, sf0001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("at-once"))
    report = rows(U.run_daily_update(spark, sf0001, folder))
    return folder, report


def tables_of(spark, folder):
    release = Release(spark, folder)
    schemas = {"catalog": TABLES["catalog"], "listings": U.STATE, "history": U.HISTORY, "captures": page_store.CAPTURES}
    return {name: rows(release.read(name, schema)) for name, schema in schemas.items()}


def test_any_split_of_the_pages_and_any_stop_give_the_same_tables(spark, sf0001, inputs, at_once, tmp_path, monkeypatch):
    folder = str(tmp_path)
    U.publish_first_catalog(spark, folder, tables.catalog(spark, sf0001))
    pages = tables.snapshots(spark, sf0001)
    first = pages.filter(F.col("snapshot_id") % 3 == 1)

    def stop(*_):
        raise InterruptedError

    for step in (("Release.append",), ("Release.replace",), ("csv.write_source_csvs",), ("Release.publish",)):
        with monkeypatch.context() as patch:
            patch.setattr(f"pricegrid.plans.daily_update.{step[0]}", stop)
            with pytest.raises(InterruptedError):
                page_store.store_pages(first, folder)
                U.build_waiting_days(spark, folder, *inputs)
    U.build_waiting_days(spark, folder, *inputs)  # nothing new arrives: what was stored is built
    for batch in (pages.filter(F.col("snapshot_id") % 3 == 0), pages.filter(F.col("snapshot_id") % 3 != 0)):
        page_store.store_pages(batch, folder)
        U.build_waiting_days(spark, folder, *inputs)
    assert rows(U.crawl_report(Release(spark, folder))) == at_once[1]
    assert tables_of(spark, folder) == tables_of(spark, at_once[0])


def test_an_added_day_leaves_other_files_alone(spark, sf0001, inputs, tmp_path):
    folder = str(tmp_path)
    pages = tables.snapshots(spark, sf0001).filter("source_id = 'lotte' or source_id = 'bhx'")
    day = pages.filter("source_id = 'bhx' and html is not null").agg(F.max(F.to_date("captured_at"))).first()[0]
    added = (F.col("source_id") == "bhx") & (F.to_date("captured_at") == F.lit(day))
    page_store.store_pages(pages.filter(~added), folder)
    U.build_waiting_days(spark, folder, *inputs)
    before = Release(spark, folder)
    page_store.store_pages(pages.filter(added), folder)
    U.build_waiting_days(spark, folder, *inputs)
    after = Release(spark, folder)
    for table in ("captures", "contents", "catalog"):
        changed = {p for p, folders in after.parts(table).items() if before.parts(table).get(p) != folders}
        assert len(changed) == 1 and str(day) in changed.pop()
    for table in ("listings", "history"):
        assert all(before.parts(table)[p] == folders for p, folders in after.parts(table).items() if p.startswith("lottemart"))
    files = page_store.read_pages(after, [f"bhx@{day}"]).inputFiles()
    assert files and all(f"bhx@{day}" in f or "bhx%40" in f for f in files)


def test_the_page_store_gives_every_page_back(spark, sf0001, tmp_path):
    pages = tables.snapshots(spark, sf0001)
    page_store.store_pages(pages.filter("snapshot_id % 2 = 0"), str(tmp_path))
    summary = rows(page_store.store_captured_pages(spark, sf0001, str(tmp_path)))
    assert rows(page_store.store_captured_pages(spark, sf0001, str(tmp_path))) == summary
    assert rows(page_store.read_pages(Release(spark, str(tmp_path)))) == rows(pages)
    assert len(os.listdir(tmp_path / "releases")) == 3
