"""quarry: order, creator and activity-event data jobs on Spark.

The package is a set of ``DataFrame -> DataFrame`` functions with I/O at the
edges:

* ``quarry.functions``  column expressions (cleaning, scoring, message codecs)
* ``quarry.sources``    readers and writers (Parquet tables, CSV sheets, JSON
  payloads, message topics)
* ``quarry.operators``  table-level transforms (sheet cleaning, dimensions,
  facts, reports, social collection, events)
* ``quarry.plans``      end-to-end batch jobs that read named tables from a
  folder and write their results
* ``quarry.streaming``  Structured Streaming jobs over message topics and the
  activity stream
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
