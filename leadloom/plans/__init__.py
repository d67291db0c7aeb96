"""Ready-to-run queries over a data directory. Each is a function of `(spark, data_dir)` that returns a DataFrame.

None of them modifies the data directory or calls a CRM. Those that run a job do a *dry run*: on copies in the
shared scratch directory, and against a fake CRM. `sql/` has portable SQL equivalents of the exact queries.
"""
