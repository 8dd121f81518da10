"""Physical plan properties that matter at scale."""

import numpy as np

from vectag.operators.assign import assign_clusters
from vectag.operators.items import join_items
from vectag.operators.model import Centroids
from vectag.operators.search import build_index, central_items


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_assignment_does_not_shuffle(spark, example):
    vectors, _tags = example
    cents = Centroids(np.arange(2), np.array([[1.0, 0.0], [10.0, 10.0]]))
    plan = _plan(assign_clusters(vectors, cents))
    assert "Exchange" not in plan and "MapInArrow" in plan


def test_central_items_limits_before_the_shuffle(spark, example):
    vectors, tags = example
    items = join_items(vectors, tags)
    cents = Centroids(np.arange(2), np.array([[1.0, 0.0], [10.0, 10.0]]))
    plan = _plan(central_items(build_index(items, cents, np.array([4, 2])), 2))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_parquet_scan_reads_only_needed_columns(spark, data_dir):
    from vectag.plans import vectors

    plan = _plan(vectors.vector_add(spark, f"{data_dir}/sf0.001"))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "crawl_tag" in scan and "photo_id" not in scan and "crawled_at" not in scan
