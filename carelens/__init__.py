"""carelens: cohort, adherence, relational and survey analytics on Spark.

Every job is a function from DataFrames to a DataFrame built with the
DataFrame / SQL API, so Catalyst plans it and the data stays on the
executors.  ``carelens.jobs`` exposes one callable ``(spark, path)`` per
published query; ``carelens.plans`` holds the building blocks.
"""

__all__ = ["jobs"]
