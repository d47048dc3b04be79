"""martforge: a marketplace warehouse built as Spark DataFrame jobs.

Layers, from the landing CSV files to the KPI marts:

* ``sources``    landing files, raw tables partitioned by ``load_date``, and the
                 catalog-backed warehouse store (overwrite, partition replace, upsert).
* ``functions``  column expressions shared by every model (cleaning, safe parsing,
                 date keys, hashed keys, calendars, safe ratios).
* ``operators``  the models as ``DataFrame -> DataFrame`` functions: staging,
                 current state, star schema, marts, incremental maintenance, data
                 checks, profiling, history and approximate statistics.
* ``plans``      runnable jobs that read a folder of raw tables and run one model,
                 check suite or end-to-end build.
* ``streaming``  Structured Streaming variants of ingestion and the daily mart.
"""

__version__ = "0.1.0"
