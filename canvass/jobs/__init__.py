"""Job entry points: functions that take ``(spark, source)``, read inputs and return a DataFrame.

``source`` is a directory containing ``NAME.parquet`` for each table, a catalog database, or any
other source described in ``canvass.sources.inputs``. Jobs that write tables also take an
``output_dir``. If it is omitted, they write to a temporary directory under
``spark.checkpoint.dir`` that exists until the application ends.

If a job's result can be expressed in plain SQL, ``sql/NAME.sql`` contains a reference query in
DuckDB's dialect. The tests compare each job's output with its reference query.
"""
