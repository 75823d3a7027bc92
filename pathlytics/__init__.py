"""pathlytics: cookieless web analytics as Spark DataFrame and Structured Streaming jobs.

The library turns a raw log of tracking requests into pseudonymized events and
sessions, keeps hourly and daily rollups, applies retention, and answers the
dashboard questions (headline figures, series, top values, vitals, live
visitors, funnels, exports) for one site or all of them.

Subpackages:

* ``sources``    explicit table schemas, readers and the payload decoders
* ``functions``  column helpers: byte caps, URL parts, IP addresses, time buckets
* ``operators``  DataFrame -> DataFrame transformations (enrichment, sessions,
                 rollups, reports, funnels, exports)
* ``plans``      whole jobs that read a folder of tables and run the operators
* ``streaming``  Structured Streaming versions of ingest, sessions and rollups
"""

__version__ = "0.1.0"
