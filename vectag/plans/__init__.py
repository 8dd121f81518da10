"""End-to-end jobs over a folder of Parquet tables (one ``<name>.parquet`` per table).

Every job takes ``(spark, folder)`` and returns a DataFrame.
"""
