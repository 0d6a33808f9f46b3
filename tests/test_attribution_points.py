"""Attribution points against the feature table, repeated readouts included."""

from __future__ import annotations

import math

from prognos.plans import features
from prognos.sources import tables


def test_last_readout_of_each_time(spark, odd_dir):
    readouts = tables.readouts(spark, odd_dir)
    whole = features.feature_table(readouts).collect()
    latest = {}
    sensors = features.DEFAULT_SPEC.sensors
    for r in whole:
        order = tuple((r[c] is not None, r[c] or 0) for c in sensors)
        key = (r["vehicle_id"], r["time_step"])
        latest[key] = max(latest.get(key, order), order)
    for hot_rows in (None, 20):
        lasts = features.feature_table(readouts, hot_rows=hot_rows, last_per_time=True).collect()
        assert len(lasts) == len(latest)
        for r in lasts:
            assert tuple((r[c] is not None, r[c] or 0) for c in sensors) == latest[r["vehicle_id"], r["time_step"]]
