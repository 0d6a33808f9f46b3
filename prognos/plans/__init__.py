"""Jobs: each reads the source tables of a folder and runs one step of the workflow.

A job is a function ``(spark, source_dir, ...) -> DataFrame``.  Where a job's
result can be stated in plain SQL, the SQL sits beside it as a constant named
for what it computes; the tests run it in DuckDB over the same tables.
"""
