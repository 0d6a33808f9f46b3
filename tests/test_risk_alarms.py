"""The streamed alarm log ends equal to one computed from all scores at once, whatever the order of arrival."""

from __future__ import annotations

from pyspark.sql import functions as F

from prognos.operators.alarms import alarm_log
from prognos.plans.evaluation import scored, thresholds
from prognos.sources import tables
from prognos.streaming.risk_alarms import current_alarms, risk_alarms, start_risk_alarms
from tests.conftest import assert_same_rows


def _at_once(spark, source):
    seen = (tables.risk_scores(spark, source).filter("split = 'test'").groupBy("run_id", "vehicle_id", "time_step")
            .agg(F.max("risk").alias("risk")))
    return alarm_log(seen, thresholds(scored(spark, source)))


def test_late_scores_split_and_join_alarms(spark, sf001, tmp_path):
    raw = spark.read.parquet(tables.table_path(sf001, "risk_scores"))
    for b in range(3):                      # every part holds readouts between those of the others, and some repeat
        raw.filter((F.pmod(F.hash("time_step"), F.lit(3)) == b) | (F.pmod(F.hash("time_step"), F.lit(7)) == b)).coalesce(1).write.parquet(
            str(tmp_path / f"incoming/part{b}"))
    cuts = thresholds(scored(spark, sf001)).select("run_id", "threshold").checkpoint()
    root = str(tmp_path / "state")
    query = start_risk_alarms(spark, str(tmp_path / "incoming/part*"), root, cuts, max_files_per_trigger=1)
    query.awaitTermination()
    assert len(query.recentProgress) >= 3
    want = [tuple(r) for r in _at_once(spark, sf001).collect()]
    assert want
    assert_same_rows(current_alarms(spark, root), want)


def test_alarm_job(spark, odd_dir):
    assert_same_rows(risk_alarms(spark, odd_dir), [tuple(r) for r in _at_once(spark, odd_dir).collect()])
