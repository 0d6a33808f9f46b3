"""Repairs, sensor outages and truck specifications: what happened to a truck and how it is built."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prognos.operators.ordering import positions
from prognos.spec import DEFAULT_SPEC

SPEC_COLUMNS = tuple(f"spec_{i}" for i in range(8))
#: Counters report this value (2**32 - 1) when they have no reading.
NO_READING = 4294967295.0


def next_repair(rows: DataFrame, repairs: DataFrame, strictly_after: bool = False) -> DataFrame:
    """``rows`` with ``next_repair``: the truck's earliest repair at or after (or strictly after) ``time_step``.

    A truck's distinct repair times travel as one short list, so its readouts meet one row, however many they are.
    """
    times = repairs.filter(F.col("time_step").isNotNull()).groupBy("vehicle_id").agg(F.collect_set("time_step").alias("_repairs"))
    t = F.col("time_step")
    ahead = F.filter("_repairs", lambda r: r > t if strictly_after else r >= t)
    return rows.join(times, "vehicle_id", "left").withColumn("next_repair", F.array_min(ahead)).drop("_repairs")


def horizon_labels(readouts: DataFrame, labels: DataFrame, repairs: DataFrame, horizon: float = 48) -> DataFrame:
    """Labels each readout of a labelled truck by whether a repair follows within ``horizon`` time steps.

    NULL where the truck left the study before the horizon ended, so nobody knows.  Differences
    are rounded to 3 decimals, which removes the noise of binary fractions.
    """
    length = labels.groupBy("vehicle_id").agg(F.max("length_of_study_time_step").alias("_length"))
    rows = next_repair(readouts.select("vehicle_id", "time_step").join(length, "vehicle_id"), repairs)
    steps = F.round(F.col("next_repair") - F.col("time_step"), 3)
    watched = F.round(F.col("_length") - F.col("time_step"), 3)
    label = F.when(steps <= horizon, 1).when((steps > horizon) | (watched >= horizon), 0)
    return rows.select("vehicle_id", "time_step", steps.alias("steps_to_repair"), label.cast("int").alias("label"))


def spec_code(value: Column) -> Column:
    """A specification without surrounding white space (any Unicode kind) in upper case; NULL if nothing is left."""
    return F.nullif(F.upper(F.regexp_replace(value, r"(?U)\A\s+|\s+\z", "")), F.lit(""))


def spec_codes(specifications: DataFrame, columns: tuple[str, ...] = SPEC_COLUMNS) -> DataFrame:
    """One row per truck with the code of each specification."""
    return specifications.groupBy("vehicle_id").agg(*[F.max(spec_code(F.col(c))).alias(c) for c in columns])


def spec_code_counts(specifications: DataFrame, columns: tuple[str, ...] = SPEC_COLUMNS) -> DataFrame:
    """Trucks and spellings per (specification, code), with the specification's share of missing values.

    A specification without any code keeps one row with a NULL code.
    """
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("specification"), F.col(c).alias("value")) for c in columns]))
    long = specifications.select(cells.alias("c")).select("c.specification", "c.value")
    spelled = long.groupBy("specification", "value").agg(F.count(F.lit(1)).alias("n"))
    coded = spelled.groupBy("specification", spec_code(F.col("value")).alias("code")).agg(
        F.sum("n").alias("trucks"), F.count(F.lit(1)).alias("spellings"))
    missing = F.sum(F.when(F.col("code").isNull(), F.col("trucks")).otherwise(0))
    share = coded.groupBy("specification").agg((missing / F.sum("trucks")).alias("null_share"))
    found = coded.filter(F.col("code").isNotNull())
    names = specifications.sparkSession.createDataFrame([(c,) for c in columns], "specification string")
    zero = F.lit(0).cast("bigint")
    return names.join(share, "specification", "left").join(found, "specification", "left").select(
        "specification", "code", F.coalesce("trucks", zero).alias("trucks"), F.coalesce("spellings", zero).alias("spellings"),
        F.coalesce("null_share", F.lit(1.0)).alias("null_share"))


def repair_survival(labels: DataFrame, repairs: DataFrame, specifications: DataFrame) -> DataFrame:
    """Share of trucks still without a repair over time (Kaplan-Meier), for the fleet and per specification code.

    A truck is watched until its first repair or, without one in the study, until its study ends.
    """
    length = labels.groupBy("vehicle_id").agg(F.max("length_of_study_time_step").alias("length"))
    first = repairs.groupBy("vehicle_id").agg(F.min("time_step").alias("first"))
    hit = F.coalesce(F.col("first") <= F.col("length"), F.lit(False))
    ends = length.join(first, "vehicle_id", "left").select(
        "vehicle_id", F.when(hit, F.col("first")).otherwise(F.col("length")).alias("time_step"), hit.alias("hit"))
    groups = F.array(F.struct(F.lit("all").alias("specification"), F.lit("ALL").alias("code")),
                     *[F.struct(F.lit(c).alias("specification"), F.col(c).alias("code")) for c in SPEC_COLUMNS])
    member = ends.join(spec_codes(specifications), "vehicle_id", "left").select("time_step", "hit", F.explode(groups).alias("g"))
    key = ["specification", "code"]
    counts = member.filter(F.col("g.code").isNotNull()).groupBy("g.specification", "g.code", "time_step").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("hit").alias("repaired"))
    # From here on there is one row per group and distinct time, however many trucks there are.
    later = Window.partitionBy(*key).orderBy(F.desc("time_step")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    so_far = Window.partitionBy(*key).orderBy("time_step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = counts.withColumn("at_risk", F.sum("n").over(later)).filter("repaired > 0")
    log_kept = F.when(F.col("repaired") < F.col("at_risk"), F.log1p(-F.col("repaired") / F.col("at_risk"))).otherwise(0.0)
    # When all trucks at risk are repaired at once, none is left and no later row exists.
    survival = F.when(F.col("repaired") == F.col("at_risk"), 0.0).otherwise(F.exp(F.sum(log_kept).over(so_far)))
    return steps.select(*key, "time_step", "at_risk", "repaired", survival.alias("survival"))


def sensor_outages(readouts: DataFrame, counters: tuple[str, ...] = DEFAULT_SPEC.counters,
                   hot_rows: int | None = None) -> DataFrame:
    """Longest unbroken stretches of a truck's readout times at which a counter is missing.

    Within an outage the number of earlier times with a reading stays the same, so that
    number names the outage; it comes from running counts that also work for a truck with very many readouts.
    """
    lost = [F.min((F.col(c).isNull() | F.isnan(c) | (F.col(c) == NO_READING)).cast("int")).alias(c) for c in counters]
    times = readouts.groupBy("vehicle_id", "time_step").agg(*lost)
    run = positions(times, ["vehicle_id"], [F.col("time_step")], position="_n", sums=tuple(counters), hot_rows=hot_rows)
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("counter"), F.col(c).alias("lost"),
                                         (F.col("_n") + 1 - F.col(f"{c}_cum")).alias("before")) for c in counters]))
    gaps = (run.select("vehicle_id", "time_step", cells.alias("c")).filter("c.lost = 1")
            .groupBy("vehicle_id", "c.counter", "c.before")
            .agg(F.min("time_step").alias("first_step"), F.max("time_step").alias("last_step"), F.count(F.lit(1)).alias("readouts")))
    present = times.groupBy("vehicle_id").agg(
        F.create_map(*[x for c in counters for x in (F.lit(c), F.sum(1 - F.col(c)))]).alias("_present"))
    return gaps.join(present, "vehicle_id").select(
        "vehicle_id", "counter", "first_step", "last_step", "readouts",
        (F.col("before") < F.col("_present")[F.col("counter")]).alias("resumed"))
