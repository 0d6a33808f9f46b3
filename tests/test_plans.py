"""Physical-plan properties: one shuffle for the feature table, no Python in SQL jobs, no single-task windows."""

from __future__ import annotations

import re

import pytest

from prognos.plans import cleaning, evaluation, features, reporting
from prognos.plans.features import feature_table
from prognos.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_table_shuffles_readouts_once(spark, sf001):
    plan = _plan(feature_table(tables.readouts(spark, sf001)))
    shuffles = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    assert len(shuffles) == 1 and shuffles[0].startswith("vehicle_id")
    assert "SinglePartition" not in plan


@pytest.mark.parametrize("job", [cleaning.latest_usage_trend, features.counter_features, features.histogram_features,
                                 evaluation.pr_curve, evaluation.classification_report, reporting.risk_timeline,
                                 reporting.inspection_queue, reporting.attribution_summary])
def test_no_python_and_no_single_partition_window(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert not re.search(r"(BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas)", plan)
    assert "SinglePartition" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(cleaning.latest_usage_trend(spark, sf001))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas and all("s666_0" not in s for s in schemas)


def test_split_filter_reaches_the_scan(spark, sf001):
    plan = _plan(reporting.inspection_queue(spark, sf001))
    assert "PushedFilters: [IsNotNull(split), EqualTo(split,test)]" in plan
