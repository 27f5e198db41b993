"""Filtering pages by the reputation of their host.

Some pages have an outcome: they turned out bad or not. A host with many such
pages is judged by them; one with few is judged mostly by its registered
domain, and that by its suffix. Each level is a beta-binomial prior for the
next: the level above gives the mean, and the spread of the bad shares over
all groups of the level (beyond what chance explains) gives how many pages the
prior is worth. A host is blocked if even the lower bound of its bad share
lies above a limit.

Listed rules come first: a rule names a host, with its subdomains, and the
start of a path.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from actimetry.llm.text import carried, stored
from actimetry.llm.urls import registered_domain, url_host, url_path, url_suffix

#: Bounds of what a prior is worth, in pages. Equal groups would make it infinite.
LEAST_WORTH, MOST_WORTH = 1.0, 1000.0


def matched_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule (``host/path``) that fits; NULL if none does."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _prior_worth(groups: DataFrame) -> float:
    """How many pages the prior ``mean`` is worth for ``groups`` (labelled, bad, mean), by the method of moments."""
    n, mean = F.col("labelled"), F.col("mean")
    chance = mean * (1 - mean)
    moments = groups.where(n > 0).agg(
        F.sum((F.col("bad") - n * mean) ** 2 / n).alias("found"),
        F.sum(chance).alias("chance"),
        F.sum(chance * (n - 1)).alias("room"),
    ).first()
    if not moments["room"]:
        return MOST_WORTH
    alike = (moments["found"] - moments["chance"]) / moments["room"]
    return MOST_WORTH if alike <= 0 else min(MOST_WORTH, max(LEAST_WORTH, 1 / alike - 1))


def host_reputation(pages: DataFrame) -> DataFrame:
    """The posterior bad share of every host of ``pages`` (host, bad: true, false or NULL if unknown).

    Returns host, domain, suffix, labelled, bad, ``bad_share`` (posterior mean)
    and ``spread`` (posterior standard deviation), one row for each host.
    """
    hosts = stored(
        pages.groupBy("host")
        .agg(F.count("bad").alias("labelled"), F.count_if("bad").alias("bad"))
        .withColumns({"domain": registered_domain(F.col("host")), "suffix": url_suffix(F.col("host"))})
    )
    total = hosts.agg(F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad")).first()
    # One bad and one good page stand in for all knowledge from elsewhere.
    above = hosts.select("suffix").distinct().withColumn("mean", F.lit(((total["bad"] or 0) + 1) / ((total["labelled"] or 0) + 2)))
    parent = "suffix"
    for level in ("suffix", "domain", "host"):
        keys = dict.fromkeys([level, parent])
        groups = (
            hosts.groupBy(*keys)
            .agg(F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad"))
            .join(above, parent)
        )
        worth = _prior_worth(groups)
        posterior = (F.col("bad") + F.col("mean") * worth) / (F.col("labelled") + worth)
        groups = groups.withColumn("posterior", posterior).withColumn("weight", F.col("labelled") + worth)
        above, parent = groups.select(level, F.col("posterior").alias("mean")), level
    share = F.col("posterior")
    spread = F.sqrt(share * (1 - share) / (F.col("weight") + 1))
    return groups.select("host", "domain", "labelled", "bad", share.alias("bad_share"), spread.alias("spread"))


def judge_urls(
    pages: DataFrame,
    rules: Mapping[str, str],
    most_bad: float = 0.5,
    certainty: float = 1.645,
    url: str = "url",
    bad: str = "bad",
) -> DataFrame:
    """Adds host, path, rule, bad_share, bad_share_bound and verdict to every page.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``. ``bad`` is the
    page's outcome, NULL where it is unknown. Where no rule fits, the page is
    blocked if its host's bad share is above ``most_bad`` even ``certainty``
    standard deviations below its mean. A NULL url and one without ``://`` have
    an empty host and path, and such pages are judged together as one host.
    Added columns replace columns of the same name.
    """
    added = ("host", "path", "rule", "bad_share", "bad_share_bound", "verdict")
    parsed = pages.select(
        carried(pages, *added),
        url_host(F.col(url)).alias("host"),
        url_path(F.col(url)).alias("path"),
        F.col(bad).cast("boolean").alias("bad"),
    )
    hosts = host_reputation(parsed.select("host", "bad")).select("host", "bad_share", "spread")
    by_host = F.when(F.col("bad_share_bound") > most_bad, "block").otherwise("allow")
    judged = (
        parsed.join(hosts, "host")
        .withColumn("bad_share_bound", F.greatest(F.lit(0.0), F.col("bad_share") - certainty * F.col("spread")))
        .withColumn("rule", matched_rule(F.col("host"), F.col("path"), rules))
    )
    listed = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        listed = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(listed)
    return judged.withColumn("verdict", F.coalesce(listed, by_host)).select("row.*", *added)
