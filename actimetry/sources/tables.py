"""Reading stored tables.

A folder holds one Parquet dataset per table, named ``<table>.parquet``.
Reads are lazy; Catalyst prunes the columns an analysis does not use and
pushes its filters into the Parquet scan.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

BIKE_TRIPS = "bike_trips"
BIKE_STATIONS = "bike_stations"
STATION_STATUS = "station_status"
EXAM_MESSAGES = "exam_messages"
GAME_REQUESTS = "game_requests"
GAME_MESSAGES = "game_messages"
REVIEWED_PAGES = "reviewed_pages"
DOMAIN_SUFFIXES = "domain_suffixes"


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` inside ``folder``."""
    return posixpath.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan table ``name`` stored in ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def scan_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """Scan a table registered in the session catalog."""
    return spark.table(name)
