"""Reviewed web pages by the domain that someone registered."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OCTET = "(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
#: An IPv4 address, or an IPv6 address in brackets.
IP_ADDRESS = rf"^({_OCTET}(\.{_OCTET}){{3}}|\[.*\])$"


def url_host(url: Column) -> Column:
    """The host of an http or https url in lower case, without login, port and final dot; NULL if there is none."""
    authority = F.regexp_extract(url, r"^(?i:https?)://([^/?#]*)", 1)
    host = authority
    for unwanted in (r"(?s)^.*@", r":[0-9]*$", r"\.$"):
        host = F.regexp_replace(host, unwanted, "")
    return F.nullif(F.lower(host), F.lit(""))


def registered_domains(hosts: DataFrame, suffixes: DataFrame) -> DataFrame:
    """``hosts`` (``host``, distinct) with ``registered_domain``: the longest public suffix and the label before it.

    The last label serves as suffix where ``suffixes`` (``suffix``) names none. Hosts
    that are a suffix, IP addresses and NULL stand for themselves.
    """
    labels = F.split("host", r"\.")
    tail = lambda size: F.array_join(F.slice(labels, F.size(labels) - size + 1, size), ".")
    named = hosts.where(~F.col("host").rlike(IP_ADDRESS))
    tails = named.select("host", F.explode(F.sequence(F.lit(1), F.size(labels))).alias("size"))
    known = (
        tails.withColumn("suffix", tail(F.col("size")))
        .join(suffixes.select(F.lower("suffix").alias("suffix")), "suffix", "left_semi")
        .groupBy("host").agg(F.max("size").alias("size"))
    )
    kept = F.least(F.coalesce("size", F.lit(1)) + 1, F.size(labels))
    domain = F.when(F.col("host").rlike(IP_ADDRESS), F.col("host")).otherwise(tail(kept))
    return hosts.join(known, "host", "left").withColumn("registered_domain", domain).drop("size")


def wilson_low(successes: Column, trials: Column, z: float = 1.96) -> Column:
    """Lower end of the Wilson score interval of a share; 0 without successes."""
    share = successes / trials
    spread = z * F.sqrt(share * (1 - share) / trials + z * z / (4 * trials * trials))
    return F.when(successes == 0, 0.0).otherwise((share + z * z / (2 * trials) - spread) / (1 + z * z / trials))


def host_reputation(pages: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Labelled pages, the share of bad ones and its lower bound for each registered domain.

    Pages without ``is_bad`` don't count; urls without a host form one row with a NULL domain.
    Pages are counted per host first, so a large site is one row when domains are looked up.
    """
    hosts = (
        pages.where(F.col("is_bad").isNotNull())
        .groupBy(url_host(F.col("url")).alias("host"))
        .agg(F.count(F.lit(1)).alias("pages"), F.count_if("is_bad").alias("bad"))
    )
    counts = registered_domains(hosts, suffixes).groupBy("registered_domain").agg(
        F.sum("pages").alias("page_count"), F.sum("bad").alias("bad")
    )
    return counts.select(
        "registered_domain",
        "page_count",
        (F.col("bad") / F.col("page_count")).alias("bad_share"),
        wilson_low(F.col("bad"), F.col("page_count")).alias("bad_share_low"),
    )
