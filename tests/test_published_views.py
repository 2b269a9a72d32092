"""The published SQL views equal their jobs, also after the mart was rebuilt in place."""

import os

import pytest
from pyspark.sql import functions as F

from adlift.operators import views
from adlift.operators.mart import build_mart
from adlift.plans import common
from adlift.sources import published_views, sinks
from tests.conftest import assert_same_rows


def check_views(spark, mart):
    for name, query, _ in published_views.VIEWS:
        found, expected = spark.table(name), getattr(views, query)(mart)
        assert found.columns == expected.columns
        assert [f.dataType for f in found.schema] == [f.dataType for f in expected.schema]
        assert_same_rows(found.collect(), expected.collect())


def test_views_follow_a_rebuilt_mart(spark, data_root, scratch):
    mart = common.load_mart(spark, os.path.join(data_root, "sf0.001"))
    sinks.write_mart(mart.where(F.col("date") < "2026-02-01"), scratch)
    out = published_views.register_views(spark, scratch)
    assert out.columns == ["view_name", "query"] and out.count() == 11
    check_views(spark, sinks.read_mart(spark, scratch))
    sinks.write_mart(mart, scratch)
    assert spark.table(published_views.MART_VIEW).count() == mart.count()
    check_views(spark, sinks.read_mart(spark, scratch))


@pytest.mark.parametrize("yields", [[1], [1, 2], [1, 2, 2, 2, 9], [3] * 40 + [1, 2], list(range(1, 1200)), []])
def test_quadrant_medians_of_few_many_and_equal_campaigns(spark, make_exports, scratch, yields):
    rows = [{"campaign_id": str(i), "spend": float(y), "clicks": 10 * y} for i, y in enumerate(yields)]
    mart = build_mart(make_exports(facebook=[*rows, {"campaign_id": "none", "conversions": 0, "clicks": 0}]))
    sinks.write_mart(mart, scratch)
    published_views.register_views(spark, scratch)
    assert_same_rows(spark.table("v_campaign_quadrant").collect(), views.campaign_quadrant(mart).collect())
