"""Activity analytics on Spark.

Three workloads share this package:

* bike-share demand, routes and dock shortages over trip, station and dock
  snapshot tables (:mod:`actimetry.plans.bikeshare`);
* exam attempts that arrive as JSON messages on a topic, flattened, counted
  and stored as Parquet (:mod:`actimetry.plans.assessments`);
* game API requests turned into events, enriched, split by type, published
  as a catalog table and summarised per player
  (:mod:`actimetry.plans.game_events`, :mod:`actimetry.streaming`).

Every analysis is a function from DataFrames to a DataFrame, so Catalyst sees
one lazy plan from the Parquet scan to the final top-k. The functions in
:mod:`actimetry.jobs` read the tables from a folder and run one analysis each.
"""

__version__ = "0.1.0"
