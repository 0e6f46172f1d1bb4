"""flightlake: aircraft transponder (ADS-B / SBS-1) analytics on Apache Spark.

The package turns raw receiver feed lines into a typed ``squitters`` table,
enriches every message with its US tail number and its distance from the
receiver, and answers the operational and analytical questions asked of that
table (positions, sightings, flights, watchlists, coverage, data quality)
with plain DataFrame and SQL plans that Catalyst optimises.

Layout:

* ``functions``  column expressions (tail numbers, great-circle geometry, times)
* ``sources``    readers and writers (stored tables, landed feed, JDBC)
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      jobs over a warehouse folder: ``job(spark, warehouse)``
* ``streaming``  Structured Streaming versions of the ingest and alerts
"""

from flightlake.config import Receiver

__all__ = ["Receiver"]
