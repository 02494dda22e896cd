"""tillstar: a Spark-native retail warehouse loader and transaction-stream monitor.

The package loads a supermarket's operational tables into a star schema (an
append-only ``fact_sales`` table and four upserted dimensions), one business
day at a time or over a date range, and consumes JSON transaction messages
with Structured Streaming to count them per minute.  Every job is expressed
with DataFrame / Spark SQL operations so that Catalyst and adaptive query
execution plan the physical work.

Sub-packages:

``sources``    reading source tables (Parquet, JDBC), CSV extracts, staging.
``functions``  column expressions: date parsing, text normalisation, message decoding.
``operators``  DataFrame -> DataFrame building blocks: slices, anti-join guard,
               keyed upsert, ordered scans, basket mining, identity grouping.
``plans``      whole jobs: the daily load, backfills, and the sales reports.
``streaming``  the message stream: publishing, decoding, windowed counts.
"""

__all__ = ["schemas", "session"]
