"""prognos: predictive-maintenance analytics on Spark.

The library turns raw per-truck sensor readouts into cleaned panels, rolling and
histogram features, stratified holdouts, boosted-tree risk models, evaluation
metrics, Shapley attributions and maintenance reports.  Every step is a
DataFrame -> DataFrame operator (``prognos.operators``); ``prognos.plans``
composes them into jobs that read source tables from a folder.
"""

__version__ = "0.3.0"
