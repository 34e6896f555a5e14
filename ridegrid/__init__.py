"""Taxi trip analytics on Apache Spark.

The layers, from the bottom up:

* ``functions``: column expressions (grid, distance, date and time, address and text parsing).
* ``sources``: explicit schemas, readers, the report writer and a table that supports merges.
* ``operators``: the analysis logic, as DataFrame transformations.
* ``plans``: batch jobs that read a dataset directory, run operators and write the outputs.
* ``streaming``: tables maintained by Structured Streaming, and the jobs that update them.
"""

__version__ = "0.1.0"
