"""Shared fragments of the result SQL (DuckDB dialect) over the source tables: each states what a job returns."""

from __future__ import annotations

from prognos.spec import COUNTERS, SENSORS


def nn(c: str) -> str:
    """NaN as NULL."""
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


# Readouts with NaN as NULL, all columns in file order.
RAW_READOUTS = "SELECT vehicle_id, time_step, " + ", ".join(f"{nn(c)} AS {c}" for c in SENSORS) + " FROM operational_readouts"

# Readouts after cleaning: counters filled with the truck's median, bins with 0.
CLEAN_READOUTS = (
    "SELECT vehicle_id, time_step, "
    + ", ".join(
        f"coalesce({c}, median({c}) OVER (PARTITION BY vehicle_id)) AS {c}" if c in COUNTERS else f"coalesce({c}, 0.0) AS {c}"
        for c in SENSORS)
    + f" FROM ({RAW_READOUTS}) r"
)

ORDER_RAW = "time_step, " + ", ".join(f"{c} ASC NULLS FIRST" for c in SENSORS)

# One label per truck.
TRUCK_LABELS = "SELECT vehicle_id, max(in_study_repair) AS in_study_repair FROM time_to_event GROUP BY vehicle_id"

# Labelled trucks with readouts, their fold and split.
FOLDS = f"""
SELECT vehicle_id, in_study_repair, CAST((row_number() OVER (ORDER BY in_study_repair, vehicle_id) - 1) % 10 AS INTEGER) AS fold
FROM ({TRUCK_LABELS}) l WHERE vehicle_id IN (SELECT DISTINCT vehicle_id FROM operational_readouts)
"""
SPLITS = f"""
SELECT vehicle_id, fold, CASE WHEN fold < 7 THEN 'train' WHEN fold < 9 THEN 'validation' ELSE 'test' END AS split
FROM ({FOLDS}) f
"""
LABELLED = f"""
SELECT r.vehicle_id, r.time_step, t.in_study_repair, s.split
FROM operational_readouts r JOIN time_to_event t USING (vehicle_id) JOIN ({SPLITS}) s USING (vehicle_id)
"""

# Distinct score rows with their truck's label.
SCORED = f"""
SELECT s.*, l.in_study_repair AS label FROM (SELECT DISTINCT * FROM risk_scores) s JOIN ({TRUCK_LABELS}) l USING (vehicle_id)
"""
TEST_SCORES = "SELECT DISTINCT * FROM risk_scores WHERE split = 'test'"

PR_POINTS = f"""
SELECT run_id, split, threshold, tp, fp, tp::DOUBLE / (tp + fp) AS precision,
       CASE WHEN P = 0 THEN NULL ELSE tp::DOUBLE / P END AS recall, pos
FROM (
  SELECT run_id, split, threshold, pos,
         CAST(sum(pos) OVER w AS BIGINT) AS tp, CAST(sum(neg) OVER w AS BIGINT) AS fp,
         sum(pos) OVER (PARTITION BY run_id, split) AS P
  FROM (SELECT run_id, split, risk AS threshold, count(*) FILTER (WHERE label = 1) AS pos,
               count(*) FILTER (WHERE label = 0) AS neg
        FROM ({SCORED}) x GROUP BY ALL) g
  WINDOW w AS (PARTITION BY run_id, split ORDER BY threshold DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
) c
"""

BEST_THRESHOLD = f"""
SELECT run_id, threshold, precision, recall, f1 FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY f1 DESC, threshold ASC) AS rn
  FROM (SELECT run_id, threshold, precision, recall, 2 * precision * recall / (precision + recall + 1e-9) AS f1
        FROM ({PR_POINTS}) p WHERE split = 'validation' AND recall IS NOT NULL) q
) r WHERE rn = 1
"""

TEST_CONFUSION = f"""
SELECT b.run_id, b.threshold,
       count(*) FILTER (WHERE label = 1 AND risk >= threshold) AS tp,
       count(*) FILTER (WHERE label = 0 AND risk >= threshold) AS fp,
       count(*) FILTER (WHERE label = 1 AND risk < threshold) AS fn,
       count(*) FILTER (WHERE label = 0 AND risk < threshold) AS tn
FROM ({BEST_THRESHOLD}) b LEFT JOIN ({SCORED}) s ON s.run_id = b.run_id AND s.split = 'test'
GROUP BY b.run_id, b.threshold
"""

AVERAGE_PRECISION = f"""
SELECT z.run_id, z.split, z.rows, z.positives, a.ap AS average_precision
FROM (SELECT run_id, split, count(*) AS rows, count(*) FILTER (WHERE label = 1) AS positives FROM ({SCORED}) s GROUP BY ALL) z
LEFT JOIN (SELECT run_id, split, CASE WHEN sum(pos) = 0 THEN NULL ELSE sum(pos * precision) / sum(pos) END AS ap
           FROM ({PR_POINTS}) p GROUP BY ALL) a USING (run_id, split)
"""

MEAN_RISK = f"""
SELECT m.run_id, m.vehicle_id, m.readouts, m.mean_risk, l.in_study_repair AS failed
FROM (SELECT run_id, vehicle_id, count(*) AS readouts, avg(risk) AS mean_risk FROM ({TEST_SCORES}) t GROUP BY ALL) m
LEFT JOIN ({TRUCK_LABELS}) l USING (vehicle_id)
"""
PEAK_RISK = f"""
SELECT m.run_id, m.vehicle_id, m.max_risk, l.in_study_repair AS failed
FROM (SELECT run_id, vehicle_id, max(risk) AS max_risk FROM ({TEST_SCORES}) t GROUP BY ALL) m
LEFT JOIN ({TRUCK_LABELS}) l USING (vehicle_id)
"""
TOP_FAILED = f"""
SELECT run_id, CAST(rn - 1 AS INTEGER) AS pos, vehicle_id, max_risk FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY max_risk DESC, vehicle_id) AS rn
  FROM ({PEAK_RISK}) p WHERE failed = 1) q WHERE rn <= 6
"""
EVEN_SAMPLE = f"""
WITH healthy AS (
  SELECT run_id, vehicle_id, max_risk,
         CAST(row_number() OVER (PARTITION BY run_id ORDER BY max_risk DESC, vehicle_id) - 1 AS INTEGER) AS position,
         count(*) OVER (PARTITION BY run_id) AS N
  FROM ({PEAK_RISK}) p WHERE failed = 0),
runs AS (SELECT DISTINCT run_id FROM ({TEST_SCORES}) t),
picks AS (
  SELECT r.run_id, 18 - coalesce(f.nf, 0) AS m FROM runs r
  LEFT JOIN (SELECT run_id, count(*) AS nf FROM ({TOP_FAILED}) tf GROUP BY run_id) f USING (run_id)),
plan AS (
  SELECT p.run_id, p.m, h.N, CAST(j.j AS INTEGER) AS j
  FROM picks p JOIN (SELECT DISTINCT run_id, N FROM healthy) h USING (run_id), range(0, 18) j(j)
  WHERE j.j < p.m AND h.N > 0),
located AS (
  SELECT run_id, j, CAST(CASE WHEN m = 1 THEN 0 WHEN j = m - 1 THEN N - 1
                         ELSE floor(j::DOUBLE * ((N - 1)::DOUBLE / (m - 1)::DOUBLE)) END AS INTEGER) AS position, m
  FROM plan)
SELECT l.run_id, l.j, l.position, h.vehicle_id, h.max_risk FROM located l JOIN healthy h USING (run_id, position)
"""
COHORT = f"""
SELECT run_id, seq, vehicle_id, max_risk, failed FROM (
  SELECT run_id, pos AS seq, vehicle_id, max_risk, 1 AS failed FROM ({TOP_FAILED}) a
  UNION ALL
  SELECT e.run_id, CAST(coalesce(f.nf, 0) + e.j AS INTEGER) AS seq, e.vehicle_id, e.max_risk, 0 AS failed
  FROM ({EVEN_SAMPLE}) e LEFT JOIN (SELECT run_id, count(*) AS nf FROM ({TOP_FAILED}) tf GROUP BY run_id) f USING (run_id)
) u
"""
