"""Shipment-volume comparisons, account flags and sales-rep directory jobs on Apache Spark.

The package is organised by layer:

* ``sources``   - reading the shipment, directory, account and feed tables, CSV in and out
* ``functions`` - column expressions (calendar, text keys, Student-t probability, tiers)
* ``operators`` - DataFrame -> DataFrame building blocks (periods, paired tests, quantiles, ...)
* ``plans``     - whole jobs over a data folder, one function per report
* ``streaming`` - Structured Streaming versions of the incremental jobs
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
