"""Ready-made jobs over a folder of tables.

Every job takes a ``SparkSession`` and the folder holding the tables (plus
optional parameters and output paths) and returns a DataFrame with its
result; jobs that write (sinks, quarantine tables, merged targets, stream
outputs) write under caller-given paths or, when none is given, under the
session's ``spark.checkpoint.dir``.
"""
