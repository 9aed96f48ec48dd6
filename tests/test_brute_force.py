"""Jobs without reference SQL, checked against plain pandas versions on the
odd tables (nulls, repeated rows and repeated keys)."""

import math

import pandas as pd
import pytest

from civicspark.jobs import parcels
from civicspark.plans import geo as G


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


def test_parcel_shape_coverage(spark, odd):
    land = pd.read_parquet(f"{odd}/land_records.parquet")
    shapes = pd.read_parquet(f"{odd}/parcel_shapes.parquet")
    rk = land.handle.str.strip()
    shapes = shapes[shapes["shape"].notna()]
    sk = shapes.handle.str.strip()
    shape_counts = sk.value_counts()
    matched = rk.isin(set(sk))
    got = parcels.parcel_shape_coverage(spark, odd).first()
    assert got.records == len(land) and got.matched_records == int(matched.sum())
    assert got.unmatched_records == int((~matched).sum())
    assert got.unmatched_handles == rk[~matched].nunique()
    assert got.shapes == len(shapes) and got.orphan_shapes == int((~sk.isin(set(rk))).sum())
    assert got.multi_shape_handles == int((shape_counts >= 2).sum())


def test_weighted_means_keep_missing_weight(spark):
    overlay = spark.createDataFrame(
        [("t1", 1, "A", 0.5), ("t2", 1, "A", 0.5), ("t3", 2, "B", 1.0)],
        "geoid string, neighborhood_id int, neighborhood_name string, area_weight double")
    vals = spark.createDataFrame([("t1", 100.0, 0.2), ("t2", None, None), ("t3", None, 0.4)],
                                 "geoid string, median_income double, rent_burden double")
    flood = spark.createDataFrame([(1, 0.3)], "neighborhood_id int, flood_zone_pct double")
    got = {r.neighborhood: r for r in G.area_demographics(overlay, vals, flood).collect()}
    assert got["A"].median_income == 50.0 and abs(got["A"].housing_cost_burden - 0.1) < 1e-12
    assert got["B"].median_income == 0.0 and got["B"].flood_zone_pct is None
    valid = {r.neighborhood: r for r in G.tract_weighted_income(overlay, vals).collect()}
    assert valid["A"].median_income_weighted == 100.0 and valid["A"].tract_count == 1
    assert "B" not in valid
