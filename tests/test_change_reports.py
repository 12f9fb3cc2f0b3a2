"""Alert changes, overheating spells, restated store-days and the scan for personal data, against plain statements of their rules."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict

import pytest

from strata.plans import fleet, overheating, sensitive_data
from strata.plans.truck_faults import logged_faults
from strata.sources.tables import read_table
from tests.conftest import assert_same_rows, data_dir

SCALES = pytest.mark.parametrize("scale", ["sf0.001", "odd"])


def rows(df):
    return [tuple(r) for r in df.collect()]


def alerts(events):
    """Weekly alerts of flat rows (truck, speed, temperature, time)."""
    days = defaultdict(lambda: [False, False])
    for truck, speed, temp, at in events:
        flags = days[truck, at and at.date()]
        flags[0] |= speed is not None and speed > 80
        flags[1] |= temp is not None and temp > 220
    weeks = defaultdict(lambda: [0, 0])
    for (truck, day), flags in days.items():
        week = weeks[truck, day and day - dt.timedelta(day.weekday())]
        week[0] += flags[0]
        week[1] += flags[1]
    return {key: tuple(n) for key, n in weeks.items() if any(n)}


@SCALES
def test_overheating_spells(spark, scale):
    path = data_dir(scale)
    daily = fleet.run_truck_daily_stats(spark, path).collect()
    hot = {(r.truck_id, r.report_date): r.max_temp_recorded for r in daily if r.truck_id is not None and r.report_date and (r.max_temp_recorded or 0) > 220}
    risky = {(r.truck_id, r.report_week) for r in fleet.run_at_risk_truck_weeks(spark, path).collect()}
    faults = defaultdict(list)
    for _, truck, at, signature in rows(logged_faults(read_table(spark, path, "truck_logs"))):
        faults[truck, at.date()].append(signature)
    expected, one = [], dt.timedelta(1)
    for truck, first in hot:
        if (truck, first - one) in hot:
            continue
        days = [first]
        while (truck, days[-1] + one) in hot:
            days.append(days[-1] + one)
        signatures = Counter(s for d in days for s in faults[truck, d])
        expected.append((truck, first, days[-1], len(days), max(hot[truck, d] for d in days), any((truck, d - dt.timedelta(d.weekday())) in risky for d in days),
                         signatures.total(), min(signatures, key=lambda s: (-signatures[s], s), default=None)))
    assert_same_rows(rows(overheating.run_overheating_spells(spark, path)), expected)


@SCALES
def test_sensitive_data_scan(spark, scale):
    expected = []
    for name in sensitive_data.STORED_TABLES:
        table = read_table(spark, data_dir(scale), name)
        for column in [c for c, kind in table.dtypes if kind == "string"]:
            values = [r[0] for r in table.select(column).collect() if r[0] is not None]
            for kind, pattern in (("ssn", r"(^|[^0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}($|[^0-9-])"), ("email", r"[a-z0-9._%+-]@[a-z0-9.-]+\.[a-z]{2}")):
                n = sum(re.search(pattern, v, re.ASCII | re.I | re.S) is not None for v in values)
                tag = {"ssn": "PII_HIGH", "salary": "FINANCIAL"}.get(column) if name == "employees" else None
                expected += [(name, column, kind, n, tag)] if n else []
    assert len(expected) > 1
    assert_same_rows(rows(sensitive_data.run_sensitive_data_scan(spark, data_dir(scale))), expected)
