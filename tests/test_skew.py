"""Jobs stay exact when one key holds a third of all rows."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from pricegrid.plans import catalog_reports
from pricegrid.plans.sql import ORACLE_SQL
from pricegrid.schemas import CATALOG
from pricegrid.sources import tables
from tests.compare import assert_same, duck


@pytest.fixture(scope="module")
def skewed_root(spark, tmp_path_factory, sf0001):
    # Made-up catalog: a third of the rows share one product key and brand.
    rnd = random.Random(5)
    sources = ["bachhoaxanh", "megamarket", "lottemart", "kingfoodmart", "cooponline"]
    rows = []
    for i in range(6000):
        hot = i % 3 == 0
        key = "HOT_330ML_24" if hot else f"K{rnd.randrange(400)}_330ML_6"
        brand = "Hot" if hot else rnd.choice(["A", "B", "C", None, ""])
        price = rnd.randrange(10, 600) * 1000
        pap = rnd.choice([0, price, price - rnd.randrange(0, 9) * 500, price + 1000])
        day = dt.date(2026, 3, 1) + dt.timedelta(days=rnd.randrange(20))
        src = rnd.choice(sources)
        rows.append((src, f"{src}_{key}_{rnd.randrange(50):08x}", f"title {i % 97}", brand, f"title {i % 97}", "Lon", "24", "", "330ml",
                     price, pap, "", "", "", day, key))
    root = str(tmp_path_factory.mktemp("skewed"))
    spark.createDataFrame(rows, CATALOG).repartition(8).write.parquet(os.path.join(root, "catalog.parquet"))
    tables.retailers(spark, sf0001).write.parquet(os.path.join(root, "retailers.parquet"))
    return root


@pytest.mark.parametrize(
    "name",
    ["cheapest_retailer_per_product", "price_outliers_by_product", "top_cheapest_per_brand", "top_discounts_per_day", "cross_retailer_price_compare", "brand_share_by_retailer"],
)
def test_exact_under_a_hot_key(spark, skewed_root, name):
    assert_same(getattr(catalog_reports, name)(spark, skewed_root), duck(skewed_root), ORACLE_SQL[name], name)


def test_hot_key_is_present(spark, skewed_root):
    hot = tables.catalog(spark, skewed_root).filter(F.col("product_key") == "HOT_330ML_24").count()
    assert hot == 2000
