"""Jobs: each reads the stored tables of one collection folder and returns a DataFrame.

Every job takes ``(spark, root)`` where ``root`` is the folder holding the
tables (``outage_records.parquet``, ``county_shapes.parquet``, …).  Jobs that
store results write under a fresh folder in the shared checkpoint location
named by the session and return the stored table read back.
"""
