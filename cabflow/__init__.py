"""cabflow: a taxi-trip ELT and analytics library on the PySpark DataFrame API.

Raw monthly trip files are landed into a bronze layer, refined into a
deduplicated silver staging table and a zone-enriched silver table, and
summarised into gold marts (revenue, demand, fare flags), guarded by data
tests. Every step is a function from DataFrames to DataFrames, so Catalyst
plans each job end to end; I/O happens only at the edges.

Sub-packages:

* ``cabflow.functions``  Column-level helpers (keys, money, time, flags).
* ``cabflow.sources``    Readers for raw trips, zone files, origin catalog,
                         bronze layouts and ingest.
* ``cabflow.operators``  Reusable table operators: latest-per-key, upsert,
                         schema guard, SCD2 snapshots, quantiles, checks.
* ``cabflow.plans``      The models and reports built from those pieces.
* ``cabflow.streaming``  Structured Streaming versions of staging and the
                         hourly pickup counts.
"""

__version__ = "0.1.0"
