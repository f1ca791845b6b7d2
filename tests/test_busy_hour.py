"""The busiest hour of each gateway against a direct search."""

from __future__ import annotations

from collections import defaultdict
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from edrlens import jobs


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_busy_hours_match_a_direct_search(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    names = defaultdict(list)
    for row in jobs.load_gateway_map(spark, path).collect():
        names[row.ggsn_ip].append(row.ggsn_name)
    minutes = defaultdict(lambda: defaultdict(int))
    seconds = F.unix_micros("event_time").alias("at")
    for row in jobs.load_edr(spark, path).select("*", seconds).where("event_time is not null and ggsn_ip is not null").collect():
        start = datetime.fromtimestamp(row["at"] // 60_000_000 * 60, UTC)
        down, up = row.transaction_downlink_bytes, row.transaction_uplink_bytes
        for name in names[row.ggsn_ip]:
            minutes[start.date(), name][start] += 0 if down is None or up is None else down + up
    want = {}
    for key, sums in minutes.items():
        periods = {m: sum(v for n, v in sums.items() if m <= n < m + timedelta(hours=1)) for m in sums}
        best = min(periods, key=lambda m: (-periods[m], m))
        want[key] = (int(best.timestamp()), periods[best], sum(sums.values()))
    got = jobs.gateway_busy_hour(spark, path).withColumn("busy_start", F.unix_seconds("busy_start")).collect()
    assert {(r.event_date, r.ggsn_name): (r.busy_start, r.busy_tonnage, r.day_tonnage) for r in got} == want
