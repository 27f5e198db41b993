"""Analyses over the ``reviewed_pages`` and ``domain_suffixes`` tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from actimetry.plans import web_hosts
from actimetry.sources.tables import DOMAIN_SUFFIXES, REVIEWED_PAGES, read_table


def host_reputation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled pages and the share of bad ones per registered domain, to review what URL filtering blocks."""
    return web_hosts.host_reputation(
        read_table(spark, folder, REVIEWED_PAGES), read_table(spark, folder, DOMAIN_SUFFIXES)
    )
