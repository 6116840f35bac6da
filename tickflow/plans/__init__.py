"""End-to-end jobs over a folder of feed tables.

Every job takes the Spark session and the folder holding the tables
(``tick_messages.parquet``, ``tick_files.parquet``, ...), plus keyword
parameters with the feed's defaults, and returns a DataFrame.
"""
