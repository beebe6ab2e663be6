"""Each query against its reference SQL (DuckDB), as multisets of rows.

Run on the smallest scale and on the odd copy of the tables, which holds
NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest
from cabflow.plans import enrich, marts, zones
from cabflow.streaming import hourly
from cabflow.streaming import staging as stream_staging
from tests.frames import compare, latest_landing_of_each_trip

# Batch equivalents of the streaming jobs (the streams themselves are run in
# the streaming tests): closed forms over all arrivals at once.
STREAM_CASES = {
    "stream_stage_trips": stream_staging.STREAM_STAGED_TRIPS_SQL,
    "stream_business_performance": stream_staging.STREAM_BUSINESS_PERFORMANCE_SQL,
    "stream_hourly_pickup_counts": hourly.HOURLY_PICKUP_COUNTS_SQL,
    "stream_late_row_quarantine": hourly.LATE_ROW_QUARANTINE_SQL,
}


def _stream_batch_equivalent(spark, d, name):
    import datetime

    from cabflow.sources.inputs import Inputs

    raw = Inputs(spark, d).trip_records()
    if name == "stream_stage_trips":
        return latest_landing_of_each_trip(raw)
    if name == "stream_business_performance":
        return marts.business_performance(enrich.enrich_trips(latest_landing_of_each_trip(raw), zones.snapshot_zone_history(Inputs(spark, d).zone_revisions())))
    counts, quarantined = hourly.batch_hourly_pickups(raw, datetime.timedelta(days=7))
    return counts if name == "stream_hourly_pickup_counts" else quarantined


@pytest.mark.parametrize("name", sorted(STREAM_CASES))
def test_stream_closed_forms_match_reference(spark, odd, name):
    ok, msg = compare(_stream_batch_equivalent(spark, odd, name), STREAM_CASES[name], odd)
    assert ok, msg
