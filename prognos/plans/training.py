"""Training jobs: feature matrix, boosted-tree search with early stopping, scoring, stored artifacts.

``train_and_evaluate`` is the full training step: it builds the feature table,
stores the stratified holdout, searches 30 sampled configurations (each with
early stopping on validation log loss, fitted on the train split only, positive
rows weighted by the class ratio), keeps the best by validation average
precision, tunes the threshold on validation F1 and reports test metrics.  The
model, holdout, metrics, trial log, class counts and baseline are stored under
the store folder; scoring and explanation jobs reuse them.
"""

from __future__ import annotations

import logging
import threading
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prognos.operators import evaluation as E
from prognos.operators import labels as L
from prognos.operators import model as M
from prognos.operators.boosting import Binned, binned
from prognos.operators.ordering import distributed_positions
from prognos.operators.search import PARAM_NAMES, TreeParams, sample_configurations
from prognos.plans.evaluation import METRICS_SCHEMA
from prognos.plans.feature_store import stored_features
from prognos.plans.features import feature_table
from prognos.plans.labelling import holdout_store
from prognos.session import checkpoint_dir
from prognos.sources import records, stages, tables
from prognos.spec import model_feature_names

log = logging.getLogger(__name__)

TRIALS_SCHEMA = T.StructType([
    T.StructField("iter", T.IntegerType()),
    T.StructField("max_depth", T.IntegerType()),
    T.StructField("learning_rate", T.DoubleType()),
    T.StructField("subsample", T.DoubleType()),
    T.StructField("colsample_bytree", T.DoubleType()),
    T.StructField("min_child_weight", T.IntegerType()),
    T.StructField("best_iter", T.IntegerType()),
    T.StructField("val_pr_auc", T.DoubleType()),
])


def labelled_matrix(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Labelled feature rows of every split as (vehicle_id, time_step, split, label, features).

    The feature table and the holdout are stored stages, so the matrix is
    built from stored data.
    """
    root = stages.current_root(spark, source_dir, store)
    feats = stored_features(spark, source_dir, store)
    splits = (stages.table_scan(spark, f"{root}/holdout") if stages.stage_exists(spark, f"{root}/holdout")
              else holdout_store(spark, source_dir, store))
    labelled = L.labelled_with_split(feats, tables.labels(spark, source_dir), splits)
    return M.feature_matrix(labelled, model_feature_names(), extra=("split",))


def feature_matrix(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """The model's ordered 165-feature input for every labelled readout."""
    catalog = [r["feature"] for r in tables.feature_catalog(spark, source_dir).orderBy("position").collect()]
    if catalog != model_feature_names():
        raise ValueError("feature catalog order differs from the model input order")
    return labelled_matrix(spark, source_dir, store)


def _for_fitting(matrix: DataFrame) -> tuple[Binned, float]:
    """Bin codes of the train and validation rows, and the weight of a positive train row."""
    weight = _positive_weight(matrix.filter(F.col("split") == "train"))
    return binned(matrix.filter(F.col("split").isin("train", "validation"))), weight


def _positive_weight(train: DataFrame) -> float:
    w = L.class_weight(train.withColumn("in_study_repair", F.col("label"))).collect()[0]["weight"]
    if w is None:
        raise ValueError("the train split has no positive readouts: a classifier cannot be trained on one class")
    return float(w)


def _val_ap(model, val: DataFrame) -> float | None:
    scored = M.score_risk(model, val).withColumn("_g", F.lit(1))
    return E.average_precision(scored, ["_g"]).collect()[0]["average_precision"]


def random_search(data: Binned, val: DataFrame, weight: float, n_iter: int = 30, seed: int = 42, patience: int = 50,
                  max_rounds: int = 1000, parallelism: int = 8) -> tuple[list[dict], dict]:
    """Fits every sampled configuration on the same bin codes with early stopping; trials run as concurrent Spark jobs.

    Returns the trial log (one dict per trial) and the winning trial's model by
    its trial number; the other fitted models are released as soon as a better
    trial replaces them.
    """
    configs = sample_configurations(n_iter, seed)
    lock = threading.Lock()
    best: dict = {}

    def rank(trial: dict) -> tuple:
        return (-trial["val_pr_auc"], trial["iter"])

    def run(i_params):
        i, params = i_params
        res = M.early_stopping(data, params, weight, patience, max_rounds, seed)
        ap = _val_ap(res.model, val)
        trial = {"iter": i, **params.as_dict(), "best_iter": res.best_round, "val_pr_auc": ap}
        if ap is not None:
            with lock:
                if not best or rank(trial) < rank(best["trial"]):
                    best.update(trial=trial, model=res.model)
        return trial

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        longest_first = sorted(enumerate(configs), key=lambda c: c[1].learning_rate)       # small steps take more rounds
        trials = sorted(pool.map(run, longest_first), key=lambda t: t["iter"])
    return trials, ({best["trial"]["iter"]: best["model"]} if best else {})


def _best_trial(trials: list[dict]) -> dict:
    scored = [t for t in trials if t["val_pr_auc"] is not None]
    if not scored:
        raise RuntimeError("no search trial produced a validation score")
    return sorted(scored, key=lambda t: (-t["val_pr_auc"], t["iter"]))[0]


def train_and_evaluate(spark: SparkSession, source_dir: str, store: str | None = None, n_iter: int = 30,
                       seed: int = 42, patience: int = 50, max_rounds: int = 1000, parallelism: int = 8) -> DataFrame:
    """Runs the whole training step and returns its one-row metrics record (also stored)."""
    root = stages.current_root(spark, source_dir, store)
    matrix = labelled_matrix(spark, source_dir, store).persist(StorageLevel.MEMORY_AND_DISK)
    data, weight = _for_fitting(matrix)
    val = matrix.filter(F.col("split") == "validation")
    test = matrix.filter(F.col("split") == "test")

    counts = L.class_counts(matrix.withColumn("in_study_repair", F.col("label").cast("int")))
    stages.table_replace(counts, f"{root}/class_counts")
    baseline = L.baseline_rates(test.withColumn("in_study_repair", F.col("label").cast("int")))
    stages.table_replace(baseline, f"{root}/baseline")
    log.info("class counts per split: %s", stages.table_scan(spark, f"{root}/class_counts").collect())
    log.info("all-healthy baseline: %s", stages.table_scan(spark, f"{root}/baseline").collect())

    trials, models = random_search(data, val, weight, n_iter, seed, patience, max_rounds, parallelism)
    data.unpersist()
    stages.table_replace(spark.createDataFrame([tuple(t[f.name] for f in TRIALS_SCHEMA.fields) for t in trials],
                                               TRIALS_SCHEMA), f"{root}/trials")
    best = _best_trial(trials)
    model = models[best["iter"]]
    stored = records.model_store(spark, model, model_feature_names(), f"{root}/model")

    val_scored = M.score_risk(model, val).withColumn("run", F.lit("current"))
    threshold = E.best_f1_threshold(E.pr_curve(val_scored, ["run"]), ["run"]).collect()
    if not threshold:
        raise RuntimeError("the validation split has no positive readouts: no threshold can be tuned")
    t = float(threshold[0]["threshold"])
    test_scored = M.score_risk(model, test).withColumn("run", F.lit("current"))
    counts_t = E.precision_recall(E.confusion(E.apply_threshold(test_scored, t), ["run"])).collect()[0]
    ap = E.average_precision(test_scored, ["run"]).collect()[0]
    n = counts_t["tp"] + counts_t["fp"] + counts_t["fn"] + counts_t["tn"]
    metrics = {
        "run_id": stored.path.rsplit("/", 1)[-1],
        "recall": float(counts_t["recall"]), "precision": float(counts_t["precision"]),
        "pr_auc": ap["average_precision"], "base_rate": (counts_t["tp"] + counts_t["fn"]) / n if n else None,
        "threshold": t, "best_iter": int(best["best_iter"]),
        "best_params": tuple(float(best[p]) for p in PARAM_NAMES),
    }
    record = spark.createDataFrame([tuple(metrics[f.name] for f in METRICS_SCHEMA.fields)], METRICS_SCHEMA)
    stages.table_replace(record, f"{root}/metrics", fmt="json")
    matrix.unpersist()
    return stages.table_scan(spark, f"{root}/metrics", fmt="json", schema=METRICS_SCHEMA).drop("run_id")


def trained(spark: SparkSession, source_dir: str, store: str | None = None) -> records.StoredModel:
    """The stored model of the training step, training first when none is stored."""
    root = stages.current_root(spark, source_dir, store)
    if not stages.stage_exists(spark, f"{root}/model"):
        train_and_evaluate(spark, source_dir, store)
    return records.model_load(spark, f"{root}/model")


def any_model(spark: SparkSession, source_dir: str, store: str | None = None, rounds: int = 50) -> records.StoredModel:
    """The training step's model if it is stored, else one fitted with default parameters (also stored)."""
    root = stages.current_root(spark, source_dir, store)
    if stages.stage_exists(spark, f"{root}/model"):
        return records.model_load(spark, f"{root}/model")
    if not stages.stage_exists(spark, f"{root}/single_model"):
        data, weight = _for_fitting(labelled_matrix(spark, source_dir, store))
        model = M.fit_boosted_trees(data, TreeParams(), rounds, weight)
        records.model_store(spark, model, model_feature_names(), f"{root}/single_model")
        data.unpersist()
    return records.model_load(spark, f"{root}/single_model")


def score_risk(spark: SparkSession, source_dir: str, split: str = "test", store: str | None = None) -> DataFrame:
    """The stored model's failure probability for every labelled readout of one split (stored once per model)."""
    stored = trained(spark, source_dir, store)
    root = stages.current_root(spark, source_dir, store)
    target = scores_target(root, stored, split)
    if not stages.stage_exists(spark, target):
        rows = labelled_matrix(spark, source_dir, store).filter(F.col("split") == split)
        scored = M.score_risk(stored.model, rows).select(
            "vehicle_id", "time_step", F.col("label").cast("int").alias("in_study_repair"), "risk")
        stages.table_replace(scored, target)
    return stages.table_scan(spark, target)


def scores_target(root: str, stored: records.StoredModel, split: str) -> str:
    return f"{root}/scores_{split}/{stored.path.rsplit('/', 1)[-1]}"


def fleet_scoring(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Every truck's latest readout scored with the stored model, the truck most likely to fail first.

    Trucks without a label row are scored, too.  A truck's features come from its whole history.
    """
    stored = trained(spark, source_dir, store)
    latest = feature_table(tables.readouts(spark, source_dir), last_only=True)
    matrix = M.feature_matrix(latest.withColumn("in_study_repair", F.lit(None)), stored.feature_names)
    scored = M.score_risk(stored.model, matrix).select("vehicle_id", "time_step", "risk")
    ranked = distributed_positions(scored, [], [F.desc("risk"), "vehicle_id"], position="rank")
    return ranked.withColumn("rank", F.col("rank") + 1)


def model_store(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """Saves a fitted model with its feature order, loads it back, and lists the loaded inputs."""
    stored = any_model(spark, source_dir, store)
    target = f"{stages.current_root(spark, source_dir, store)}/saved_model"
    again = records.model_store(spark, stored.model, stored.feature_names, target)
    loaded = records.model_load(spark, target)
    schema = T.StructType([T.StructField("position", T.IntegerType()), T.StructField("feature", T.StringType()),
                           T.StructField("trees", T.IntegerType()), T.StructField("model_path", T.StringType())])
    rows = [(i, f, len(loaded.model.trees), again.path) for i, f in enumerate(loaded.feature_names)]
    return spark.createDataFrame(rows, schema)


def fit_boosted_trees(spark: SparkSession, source_dir: str, store: str | None = None, rounds: int = 50) -> DataFrame:
    """Fits one class-weighted configuration on the train split; returns its trees' sizes."""
    data, weight = _for_fitting(labelled_matrix(spark, source_dir, store))
    model = M.fit_boosted_trees(data, TreeParams(), rounds, weight)
    data.unpersist()
    rows = [(i, float(w), len(t.left), t.depth()) for i, (t, w) in enumerate(zip(model.trees, model.weights))]
    schema = T.StructType([T.StructField("tree", T.IntegerType()), T.StructField("weight", T.DoubleType()),
                           T.StructField("nodes", T.IntegerType()), T.StructField("depth", T.IntegerType())])
    return spark.createDataFrame(rows, schema)


def early_stopping(spark: SparkSession, source_dir: str, store: str | None = None, patience: int = 50,
                   max_rounds: int = 1000) -> DataFrame:
    """Validation log loss after each boosting round of one configuration, with the chosen round."""
    data, weight = _for_fitting(labelled_matrix(spark, source_dir, store))
    res = M.early_stopping(data, TreeParams(), weight, patience, max_rounds)
    data.unpersist()
    schema = T.StructType([T.StructField("round", T.IntegerType()), T.StructField("val_logloss", T.DoubleType()),
                           T.StructField("best_round", T.IntegerType())])
    return spark.createDataFrame([(r, float(x), res.best_round) for r, x in enumerate(res.curve)], schema)


def random_search_job(spark: SparkSession, source_dir: str, store: str | None = None, n_iter: int = 30,
                      seed: int = 42, parallelism: int = 8) -> DataFrame:
    """The trial log of the 30-configuration search (stored by the training step)."""
    root = stages.current_root(spark, source_dir, store)
    if not stages.stage_exists(spark, f"{root}/trials"):
        train_and_evaluate(spark, source_dir, store, n_iter=n_iter, seed=seed, parallelism=parallelism)
    return stages.table_scan(spark, f"{root}/trials")
