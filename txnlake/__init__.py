"""Card-transaction lake on Spark: ingest, refine, marts, fraud scoring and audit.

The package is organised by role:

* ``sources``   -- reading the lake's tables, landing CSV files and the lake layout.
* ``functions`` -- ``Column -> Column`` building blocks (age, day part, distance, ...).
* ``operators`` -- ``DataFrame -> DataFrame`` steps: refine, marts, quality reports,
  scoring, model training and the access audit.
* ``streaming`` -- Structured Streaming jobs: incremental ingest, fraud scoring and
  live counters.
* ``plans``     -- end-to-end jobs that tie the steps together over a data folder.
"""

__version__ = "0.1.0"
