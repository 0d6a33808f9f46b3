"""How risk scores behave as alarms: threshold grids, risk trends and warning time before a repair."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prognos.functions.numeric import ratio_or_zero
from prognos.operators.ordering import positions, top_k
from prognos.operators.repairs import next_repair

#: 0.05, 0.10, ... 0.95
GRID = tuple(round(0.05 * i, 2) for i in range(1, 20))


def threshold_sweep(scored: DataFrame, grid: tuple[float, ...] = GRID) -> DataFrame:
    """Precision, recall and inspections per 100 trucks per (run, split) at each threshold of ``grid`` (ascending).

    A row's level is the number of thresholds it reaches.  Rows and trucks are counted
    per level, so the grid meets only those counts and never the rows.
    """
    level = sum((F.coalesce(F.col("risk") >= F.lit(t), F.lit(False)).cast("int") for t in grid), F.lit(0))
    group = ["run_id", "split"]
    rows = scored.select(*group, "vehicle_id", "label", level.alias("level"))
    per_truck = rows.groupBy(*group, "vehicle_id").agg(F.max("level").alias("level"))
    none = F.lit(0).cast("bigint")
    counts = (rows.groupBy(*group, "level").agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("label") == 1).alias("failures"))
              .withColumn("trucks", none)
              .unionByName(per_truck.groupBy(*group, "level").agg(F.count(F.lit(1)).alias("trucks"))
                           .withColumns({"rows": none, "failures": none})))
    steps = F.array(*[F.struct(F.lit(i + 1).alias("step"), F.lit(t).alias("threshold")) for i, t in enumerate(grid)])
    at = counts.withColumn("at", F.explode(steps))
    alarm = F.col("level") >= F.col("at.step")

    def reached(c):
        return F.sum(F.when(alarm, F.col(c)).otherwise(0))

    return at.groupBy(*group, F.col("at.threshold").alias("threshold")).agg(
        ratio_or_zero(reached("failures"), reached("rows")).alias("precision"),
        ratio_or_zero(reached("failures"), F.sum("failures")).alias("recall"),
        (ratio_or_zero(reached("trucks"), F.sum("trucks")) * 100).alias("inspections_per_100"))


def risk_trend(scores: DataFrame, truck_labels: DataFrame, label: str = "in_study_repair",
               hot_rows: int | None = None) -> DataFrame:
    """Least-squares change of risk per readout of each (run, truck), with its mean risk and outcome.

    Readouts are numbered by time, equal times by risk.  A truck with one readout has no slope.
    """
    numbered = positions(scores.select("run_id", "vehicle_id", "time_step", "risk"), ["run_id", "vehicle_id"],
                         [F.col("time_step").asc(), F.col("risk").asc()], position="n", hot_rows=hot_rows)
    per = numbered.groupBy("run_id", "vehicle_id").agg(
        F.count(F.lit(1)).alias("readouts"), F.avg("risk").alias("mean_risk"),
        F.covar_pop("n", "risk").alias("_c"), F.var_pop("n").alias("_v"))
    # Adding zero turns a rounded -0.0 into 0.0.
    slope = F.round(F.try_divide(F.col("_c"), F.col("_v")), 9) + F.lit(0.0)
    lab = truck_labels.select("vehicle_id", F.col(label).cast("int").alias("failed"))
    return per.join(lab, "vehicle_id", "left").select("run_id", "vehicle_id", "readouts", "mean_risk", slope.alias("slope"), "failed")


def warning_lead_time(scores: DataFrame, thresholds: DataFrame, repairs: DataFrame) -> DataFrame:
    """Time from the first alarm to each repair, per (run, repair of a scored truck).

    A readout counts for the truck's next repair after it and for no other one.  Runs without
    a threshold give no rows; a repair without readouts before it keeps its row with zero counts.
    """
    cut = F.broadcast(thresholds.select("run_id", "threshold"))                # one row per run
    rows = scores.select("run_id", "vehicle_id", "time_step", "risk").join(cut, "run_id")
    ahead = next_repair(rows, repairs, strictly_after=True).filter(F.col("next_repair").isNotNull())
    alarm = F.col("risk") >= F.col("threshold")
    seen = ahead.groupBy("run_id", "vehicle_id", F.col("next_repair").alias("repair_step")).agg(
        F.count(F.lit(1)).alias("readouts"), F.count_if(alarm).alias("alarms"),
        F.min(F.when(alarm, F.col("time_step"))).alias("first_alarm"))
    filed = repairs.select("vehicle_id", F.col("time_step").alias("repair_step")).distinct()
    due = rows.select("run_id", "vehicle_id").distinct().join(filed, "vehicle_id")
    zero = F.lit(0).cast("bigint")
    return due.join(seen, ["run_id", "vehicle_id", "repair_step"], "left").select(
        "run_id", "vehicle_id", "repair_step", F.coalesce("readouts", zero).alias("readouts"),
        F.coalesce("alarms", zero).alias("alarms"), "first_alarm", (F.col("repair_step") - F.col("first_alarm")).alias("lead"))


def alarm_log(scores: DataFrame, thresholds: DataFrame, hot_rows: int | None = None) -> DataFrame:
    """One row per unbroken series of a truck's successive readouts at or above its run's threshold.

    ``scores`` has one risk per (run, truck, time).  ``open`` tells that no later readout has ended the alarm.
    """
    truck = ["run_id", "vehicle_id"]
    cut = F.broadcast(thresholds.select("run_id", "threshold"))                # one row per run
    rows = scores.join(cut, "run_id").select(*truck, "time_step", "risk", (F.col("risk") < F.col("threshold")).cast("int").alias("quiet"))
    # Readouts of one alarm have the same number of quiet ones before them.
    numbered = positions(rows, truck, [F.col("time_step")], position="_n", sums=("quiet",), hot_rows=hot_rows)
    last = rows.groupBy(*truck).agg(F.max("time_step").alias("_end"))
    series = numbered.filter("quiet = 0").groupBy(*truck, "quiet_cum").agg(
        F.min("time_step").alias("first_step"), F.max("time_step").alias("last_step"),
        F.count(F.lit(1)).alias("readouts"), F.max("risk").alias("peak_risk"))
    return series.join(last, truck).select(
        *truck, "first_step", "last_step", "readouts", "peak_risk", (F.col("last_step") == F.col("_end")).alias("open"))


def inspection_backtest(scores: DataFrame, repairs: DataFrame, period: int = 48, capacity: int = 40) -> DataFrame:
    """Repairs found per (run, workshop capacity) had past rounds inspected the trucks of highest risk.

    A round at each multiple T of ``period`` ranks the trucks scored in the period before it by their latest risk; a truck is due if it
    is repaired in the period after it.  Rounds whose next period isn't over at the run's last score are left out.
    Only each round's first ``capacity`` trucks are ranked; all others are just counted.
    """
    def period_end(t):
        return (F.ceil(F.col(t) / period) * period).cast("bigint")

    turn = ["run_id", "round"]
    ends = F.broadcast(scores.groupBy("run_id").agg(F.max("time_step").alias("_end")))        # one row per run
    latest = (scores.withColumn("round", period_end("time_step")).groupBy(*turn, "vehicle_id")
              .agg(F.max(F.struct("time_step", "risk")).alias("_s")).join(ends, "run_id").filter(F.col("round") + period <= F.col("_end")))
    filed = repairs.select("vehicle_id", (period_end("time_step") - period).alias("round"), F.lit(1).alias("due")).distinct()
    trucks = (latest.select(*turn, "vehicle_id", F.col("_s.risk").alias("risk")).join(filed, ["vehicle_id", "round"], "left")
              .withColumn("due", F.coalesce("due", F.lit(0))))
    sizes = trucks.groupBy(*turn).agg(F.count(F.lit(1)).alias("ranked"), F.sum("due").alias("all_due"))
    best = top_k(trucks, turn, [F.desc("risk"), F.asc("vehicle_id")], capacity)
    hits = best.groupBy(*turn).agg(F.collect_list(F.when(F.col("due") == 1, F.col("rank"))).alias("hits"))
    each = sizes.join(hits, turn).withColumn("capacity", F.explode(F.sequence(F.lit(1), F.lit(capacity))))
    inspected = F.least(F.col("capacity").cast("bigint"), F.col("ranked"))
    found = F.size(F.filter("hits", lambda r: r <= F.col("capacity"))).cast("bigint")
    total = each.groupBy("run_id", "capacity").agg(
        F.sum(inspected).alias("inspections"), F.sum(found).alias("found"),
        F.sum(inspected * F.col("all_due") / F.col("ranked")).alias("_random"))
    return total.select("run_id", "capacity", "inspections", "found", (F.col("found") * 100 / F.col("inspections")).alias("found_per_100"),
                        (F.col("_random") * 100 / F.col("inspections")).alias("random_per_100"))
