"""Correlations, value predictions and the check of published layers, on rows the tests invent."""

import numpy as np
import pytest

from civicspark.jobs import geo
from civicspark.plans.geo import published_layer_check

SHAPE = "id int, geometry array<array<array<struct<x:double,y:double>>>>"


def model_rows(spark, rows):
    return spark.createDataFrame(rows, "neighborhood string, split string, value double, "
                                       "p_scaled double, q_scaled double, r_scaled double")


def test_layer_check_counts_shapes_and_finds_faults(spark):
    ring = [(0.0, 1.0), (2.0, 3.0), (0.0, 3.0), (0.0, 1.0)]
    layer = spark.createDataFrame([(1, [[ring, ring], [ring]]), (2, [[ring]])], SHAPE)
    row = published_layer_check("x", layer, 2).first()
    assert tuple(row) == ("x", 2, 0, 3, 16, 0.0, 1.0, 2.0, 3.0, True)
    assert not published_layer_check("x", layer, 3).first().passed
    assert not published_layer_check("x", spark.createDataFrame([(1, None)], SHAPE), 1).first().passed
    assert not published_layer_check("x", spark.createDataFrame([(1, [[[(200.0, 1.0)]]])], SHAPE), 1).first().passed


def test_published_layers_read_back_whole(spark, sf001, workdir):
    for _ in range(2):
        checks = geo.published_layer_check(spark, sf001, workdir).collect()
        assert [r.layer for r in checks if r.passed] == ["boundary_layer", "flood_layer"]
        assert checks[0].features == 79
