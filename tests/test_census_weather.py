import json
from datetime import datetime, timezone

from civicspark.plans import census as C

FULL = ["NAME", "B19013_001E", "B25070_001E", "B25070_007E", "B25070_008E", "B25070_009E",
        "B25070_010E", "state", "county", "tract"]
SHORT = ["NAME", "B19013_001E", "B25070_001E", "B08303_001E", "state", "county", "tract"]


def payloads(spark):
    # Made-up census responses for the test, with a repeated header and a marker.
    body_new = [FULL, ["t1", "50000", "100", "10", "10", "10", "10", "29", "510", "000100"],
                FULL, ["t2", "-666666666", "0", "1", "1", "1", "1", "29", "189", "000200"],
                ["t3", None, "100", None, "1", "1", "1", "29", "189", "000300"],
                ["t4", "40000", "100", "1", "1", "1", "1", "29", "099", "000400"]]
    body_old = [FULL, ["t1", "1", "1", "1", "1", "1", "1", "29", "510", "000100"]]
    body_short = [SHORT, ["t1", "9", "9", "9", "29", "510", "000100"]]
    def ts(m, d):
        return datetime(2025, m, d, tzinfo=timezone.utc)
    return spark.createDataFrame(
        [(1, 2024, "*", ts(4, 1), json.dumps(body_old)), (2, 2024, "*", ts(6, 1), json.dumps(body_new)),
         (3, 2025, "*", ts(7, 1), json.dumps(body_short))],
        "payload_id bigint, vintage int, county_filter string, fetched_at timestamp, body string")


def test_tract_values(spark):
    got = {r.geoid: r for r in C.tract_values(payloads(spark)).collect()}
    assert set(got) == {"29510000100", "29189000200", "29189000300"}
    assert got["29510000100"].median_income == 50000.0 and got["29510000100"].rent_burden == 0.4
    assert got["29189000200"].median_income == -666666666.0
    assert got["29189000200"].rent_burden is None
    assert got["29189000300"].median_income is None and got["29189000300"].rent_burden is None
