"""Jobs that read a folder of tables and return one result each.

Each job takes ``(spark, folder)``, where ``folder`` holds the input tables as
``<name>.parquet``, and returns a DataFrame; jobs that must write (sinks,
checkpoints, exports) do so under the session's shared folder.
"""
