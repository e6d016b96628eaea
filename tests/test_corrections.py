"""Repaired prices and unified categories on small rows with known results, and on whole tables."""

import unicodedata

import pytest
from pyspark.sql import functions as F

from tillcast.operators.corrections import price_factor, unified_categories
from tillcast.plans import corrections


@pytest.mark.parametrize("scale", [1.0, 0.07, 130.0])
def test_price_factors(spark, scale):
    cases = [(1.0, 1.0), (9.0, 1.0), (10.0, 1.0), (11.0, 100.0), (316.0, 100.0), (317.0, 1000.0), (0.1, 1.0),
             (0.09, 0.01), (0.0032, 0.01), (0.0031, 0.001), (0.0, 1.0), (-50.0, 1.0), (None, 1.0)]
    rows = [(None if p is None else p * scale, scale, f) for p, f in cases]
    table = spark.createDataFrame(rows, "price double, usual double, expected double")
    wrong = table.where(price_factor(F.col("price"), F.col("usual")) != F.col("expected")).collect()
    assert wrong == []


def test_categories_are_folded_and_filled(spark):
    rows = [
        (1, 5, "Мёд  и чай"), (2, 5, unicodedata.normalize("NFD", " мЁд и чай ")), (3, None, "мед и чай"), (4, 5, " "),
        (5, 7, "b"), (6, 7, "a"), (7, 7, None), (8, 9, None), (9, None, "new"), (10, None, None), (11, 3, "b"), (12, None, "B"),
    ]
    found = {r.item_id: tuple(r)[1:] for r in unified_categories(
        spark.createDataFrame(rows, "item_id long, item_category_id long, item_category string")).collect()}
    honey = "мед и чай"
    codes = {name: i for i, name in enumerate(sorted(["a", "b", "new", "unknown", honey]))}
    expected = {
        1: (5, honey, "none"), 2: (5, honey, "none"), 3: (5, honey, "id"), 4: (5, honey, "name"), 5: (7, "b", "none"),
        6: (7, "a", "none"), 7: (7, "a", "name"), 8: (9, "unknown", "none"), 9: (-1, "new", "none"),
        10: (-1, "unknown", "none"), 11: (3, "b", "none"), 12: (3, "b", "id"),
    }
    assert found == {k: (i, name, codes[name], filled) for k, (i, name, filled) in expected.items()}


def test_every_catalog_item_is_written(spark, odd, tmp_path):
    written = corrections.run(spark, "unify_item_categories", odd, str(tmp_path))
    assert written == corrections.upsert_item_catalog(spark, odd).count()
    table = spark.read.parquet(f"{tmp_path}/unify_item_categories")
    assert table.where("category_code IS NULL OR item_category IS NULL OR item_category_id IS NULL").count() == 0
