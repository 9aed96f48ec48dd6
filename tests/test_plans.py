"""Plan checks: the heavy jobs stay in the JVM, avoid all-pairs joins and
push their filters to the scans."""

import pytest

from civicspark.jobs import incidents, parcels

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas",
                "FlatMapGroupsInPandas")
ALL_PAIRS = ("CartesianProduct", "BroadcastNestedLoopJoin")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("build", [incidents.build_incident_features,
                                   parcels.build_parcel_features])
def test_no_python_and_no_all_pairs(spark, tiny, build):
    plan = physical(build(spark, tiny))
    assert not any(node in plan for node in PYTHON_NODES)
    assert not any(node in plan for node in ALL_PAIRS)


def test_incident_scans_are_pruned(spark, tiny):
    plan = physical(incidents.area_month_counts(spark, tiny))
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line and "incident_id" in line][0]
    assert "crime_description" not in scan and "address" not in scan


def test_period_filter_reaches_scan(spark, tiny):
    plan = physical(incidents.incidents_in_period(spark, tiny))
    assert "PushedFilters: [IsNotNull(year), GreaterThanOrEqual(year,2024)" in plan
