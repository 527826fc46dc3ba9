"""Batch jobs: read the inputs, run operators, write the tables and return the main result.

Every job takes ``(spark, source)``. ``source`` is a folder containing the input tables; a job with a single
input also accepts the path of that input. Jobs that write take an ``output`` folder, and default to
scratch space if none is given.

Each ``*_sql`` module defines the results of the corresponding job module in plain DuckDB SQL. No job runs that
SQL: it is an independent reference implementation that the tests compare the jobs against.
"""
