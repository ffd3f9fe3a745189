"""Ready-to-run queries. Each takes a SparkSession and the input table directory, and returns a DataFrame.

They bind the library's operators and jobs to those tables and to the project defaults in
:mod:`barlake.plans.house`. Anything a query writes goes to a new directory under ``spark.checkpoint.dir``.
"""
