"""Batch jobs: each reads its inputs, applies operators, and outputs the results.

A job is called as ``job(spark, source)``, where ``source`` is the folder of input tables or files,
and returns its main table. Jobs that write reports or tables also take ``out``, the ``Output``
sink to write to. Keyword options default to the colony's standard settings.

The ``*_sql`` modules contain DuckDB SQL reference implementations that the tests compare against.
"""
