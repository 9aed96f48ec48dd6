"""civicspark: area-level civic analytics on Apache Spark.

The library reads landed civic data (police incidents, assessor land records,
parcel shapes, daily weather, transit feed archives, census payloads and
boundary polygons), conforms it, overlays the geographies and produces
per-neighborhood summaries, rankings, model feature tables and data-quality
reports.  Every job is a composition of DataFrame operations; Python runs on
executors only to decode binary files (CSV blobs and ZIP archives).
"""

__version__ = "0.1.0"
