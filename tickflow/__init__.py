"""tickflow: stock-tick feed processing on Spark DataFrames and Structured Streaming.

The package decodes raw JSON tick messages, computes sliding-window counts,
sums and joins, running totals, rankings and price bars, and writes to message
topics and keyed price tables, on stored tables and on live streams alike.

Layout:

* ``tickflow.functions`` - column expressions (JSON codec, price text, time, 32-bit wrap).
* ``tickflow.sources``   - table readers, file and Kafka message streams, the tick generator.
* ``tickflow.operators`` - DataFrame-to-DataFrame operators (decode, windows, joins, totals, ranking).
* ``tickflow.sinks``     - message and keyed-table writers.
* ``tickflow.streaming`` - Structured Streaming jobs with checkpoints.
* ``tickflow.plans``     - end-to-end jobs over a folder of tables.
"""

__all__ = ["schema"]
