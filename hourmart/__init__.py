"""hourmart: load and model hourly, location-based weather observations on Spark.

The package plans load windows from configuration tables and a high-water
mark, ingests unit-tagged provider measurements, upserts them into a keyed
history, builds a star schema with deterministic hash keys, checks data
quality and recovers from interrupted runs.  Everything is expressed with the
DataFrame API so Catalyst plans it and the work scales with the number of
locations and the length of the history.

Layout:

* ``functions``  - column expressions (hash keys, measure validity, geodesy)
* ``sources``    - table readers and the layered Parquet store
* ``operators``  - DataFrame -> DataFrame operators (config, models, checks,
  planning, analytics, time series, spatial, learning)
* ``plans``      - end-to-end jobs and the named query catalog
* ``streaming``  - Structured Streaming ingestion jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
