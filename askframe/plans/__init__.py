"""Reports and maintenance jobs, one package per business domain.

Every job is a function that takes ``(spark, data_dir)`` plus optional keyword arguments and returns a DataFrame.
Jobs that write tables also take a ``target`` directory. Most jobs have a ``.sql`` file of the same name with an
independent reference implementation in DuckDB SQL; the tests compare the two results.
"""
