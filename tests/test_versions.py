"""Versions of a dimension that share blocks: what stays readable after others are removed, and what leaves the disk."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tillstar.plans.versions import VersionedDimension
from tillstar.plans.warehouse import Warehouse
from tillstar.schemas import DIM_PRODUCTS, Dimension


def _day(n):
    return dt.date(2026, 1, n)


def test_removed_versions_free_storage_and_kept_ones_stay_whole(spark):
    wh = Warehouse.fresh(spark)
    dim = VersionedDimension(wh, Dimension("dim_products", DIM_PRODUCTS, "product_id", "products"), block_keys=10)
    rows = lambda ids, name: spark.createDataFrame([(i, name, None, 1.0) for i in ids], DIM_PRODUCTS)
    dim.upsert(rows([1, 11, 21, None], "a"), _day(1))
    dim.upsert(rows([11, 12], "b"), _day(5))
    dim.upsert(rows([11], "c"), _day(9))
    dim.upsert(rows([], "none"), _day(20))
    names = lambda df: sorted((r.product_id or 0, r.product_name) for r in df.collect())
    files = lambda: [f for folder, _, fs in os.walk(wh.location) for f in fs if f.endswith(".parquet") and "copy=" in folder]
    before = len(files())
    assert names(dim.read(_day(5))) == [(0, "a"), (1, "a"), (11, "b"), (12, "b"), (21, "a")]
    assert dim.clean_up(_day(12), retention_days=5) == [1]
    assert len(files()) < before
    assert names(dim.read(_day(5))) == [(0, "a"), (1, "a"), (11, "b"), (12, "b"), (21, "a")]
    assert names(dim.read()) == names(dim.read(_day(9))) == [(0, "a"), (1, "a"), (11, "c"), (12, "b"), (21, "a")]
    with pytest.raises(ValueError):
        dim.read(_day(1))
    assert dim.clean_up(_day(12), retention_days=5) == []
    assert [tuple(r) for r in dim.versions().orderBy("version").collect()] == [
        (1, _day(1), _day(5), 4, True), (2, _day(5), _day(9), 5, False), (3, _day(9), _day(20), 5, False), (4, _day(20), None, 5, False)]
    later, kept = VersionedDimension(wh, dim.dim, block_keys=10), len(files())
    assert later.clean_up(dt.date(2030, 1, 1), retention_days=0) == [2, 3] and len(later.read().collect()) == 5
    assert len(files()) == kept  # a later run leaves the files of this one to the operator
