"""The maintenance application: ingest, clean, features, train, explain, report as one run.

Every stage writes its table as a new stored version.  A stage whose output is stored and whose inputs are
unchanged is skipped, so a stopped run resumes where it stopped and new data reach every table that depends on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prognos.operators import evaluation as E
from prognos.operators import reports as R
from prognos.operators.labels import truck_labels
from prognos.operators.ordering import computed_once
from prognos.plans import explaining, feature_store, ingest, training
from prognos.plans.evaluation import run_metrics
from prognos.session import store_dir
from prognos.sources import stages, tables


def report_tables(scores: DataFrame, labels: DataFrame, trials: DataFrame | None = None) -> dict[str, DataFrame]:
    """The report tables of one run's scores (run_id, split, vehicle_id, time_step, risk).

    With the run's search ``trials`` the metrics record (test rates, tuned
    threshold, winning trial) is one of the tables.
    """
    lab = truck_labels(labels)
    test = computed_once(scores.filter(F.col("split") == "test").distinct())
    mean_risk = R.entity_mean_risk(test, lab)
    peaks = R.peak_risk(test, lab)
    cohort = R.timeline_cohort(peaks)
    scored = computed_once(E.scored_rows(scores, lab))
    val = scored.filter(F.col("split") == "validation")
    thr = E.best_f1_threshold(E.pr_curve(val, ["run_id"]), ["run_id"])
    tst = scored.filter(F.col("split") == "test").join(thr.select("run_id", "threshold"), "run_id")
    rates = E.precision_recall(E.confusion(E.apply_threshold(tst, F.col("threshold")), ["run_id", "threshold"]))
    rates = rates.withColumn("base_rate", F.try_divide((F.col("tp") + F.col("fn")).cast("double"),
                                                       (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).cast("double")))
    ap = E.average_precision(scored.filter(F.col("split") == "test"), ["run_id"]).select(
        "run_id", F.col("average_precision").alias("pr_auc"))
    summary = rates.join(ap, "run_id", "left")
    out = {
        "risk_band_summary": R.risk_band_summary(R.risk_band(mean_risk)),
        "inspection_queue": R.inspection_queue(mean_risk),
        "risk_timeline": R.risk_timeline(test, cohort, lab),
        "inspection_value": rates.select("run_id", *E.inspection_value(F.col("precision"), F.col("base_rate"))),
        "results_summary": summary.select("run_id", *E.results_summary(
            F.col("recall"), F.col("precision"), F.col("pr_auc"), F.col("base_rate"))),
    }
    if trials is not None:
        out["run_metrics"] = run_metrics(scored, trials)
    return out


_LISTING = T.StructType([T.StructField("report", T.StringType()), T.StructField("path", T.StringType()),
                         T.StructField("rows", T.LongType())])


def _store_reports(spark: SparkSession, reports: dict[str, DataFrame], root: str) -> DataFrame:
    rows = []
    for name, df in reports.items():
        path = stages.table_replace(df, f"{root}/{name}")
        rows.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, _LISTING)


def risk_reports(spark: SparkSession, source_dir: str, run_id: str | None = None, store: str | None = None) -> DataFrame:
    """Report tables for one past run (the newest by default), stored; returns their listing."""
    scores = tables.risk_scores(spark, source_dir)
    if run_id is None:
        run_id = scores.agg(F.max("run_id")).collect()[0][0]
    one = scores.filter(F.col("run_id") == run_id)
    trials = tables.search_trials(spark, source_dir).filter(F.col("run_id") == run_id)
    root = f"{store or store_dir(spark, source_dir)}/reports/{run_id}"
    return _store_reports(spark, report_tables(one, tables.labels(spark, source_dir), trials), root)


def maintenance_run(spark: SparkSession, source_dir: str, store: str | None = None, **search) -> DataFrame:
    """Runs every stage whose inputs have changed, or that isn't stored yet, and lists the report tables.

    Each changed source file is ingested anew, and all later stages read the ingested copies.  Features are built anew only for
    buckets of trucks whose readouts changed.  Model, scores and explanations belong to one state of readouts and labels, so a
    change there starts them afresh, and a stopped run goes on where it stopped.
    ``search`` options are those of ``train_and_evaluate``.
    """
    root = store or store_dir(spark, source_dir)
    sources = ingest.refresh_sources(spark, source_dir, root)
    feature_store.refresh_feature_table(spark, sources, root)
    troot = stages.current_root(spark, sources, root)
    if not stages.stage_exists(spark, f"{troot}/model"):
        training.train_and_evaluate(spark, sources, root, **search)
    stored = training.trained(spark, sources, root)
    run = stored.path.rsplit("/", 1)[-1]
    for split in ("validation", "test"):
        training.score_risk(spark, sources, split, root)
    if not stages.stage_exists(spark, f"{explaining.explained_root(spark, sources, run, root)}/attribution_waterfall"):
        explaining.explain_holdout(spark, sources, root)
    scores = None
    for split in ("validation", "test"):
        part = stages.table_scan(spark, training.scores_target(troot, stored, split)).select(
            F.lit(run).alias("run_id"), F.lit(split).alias("split"), "vehicle_id", "time_step", "risk")
        scores = part if scores is None else scores.unionByName(part)
    return _store_reports(spark, report_tables(scores, tables.labels(spark, sources)), f"{troot}/reports")
