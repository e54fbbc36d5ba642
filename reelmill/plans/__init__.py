"""Film pipeline jobs.

A job is a function of `(spark, source)`, where `source` is the directory of the source tables. Jobs
that write tables also take `target`, the warehouse directory. Jobs are composed of transformations
that take and return DataFrames and can be used independently.
"""
