"""Hosts, registered domains and their reputation. Urls are made up for the test."""

import math

from actimetry.plans.web_hosts import host_reputation

PAGES = {
    "HTTP://user:pw@x@Shop.Example.CO.uk:8080/a": "example.co.uk",
    "https://example.co.uk.?q=http://other.com": "example.co.uk",
    "https://co.uk/": "co.uk",
    "http://a.b.unknown": "b.unknown",
    "http://localhost:80": "localhost",
    "http://10.0.0.1:80/x": "10.0.0.1",
    "http://999.0.0.1/x": "0.1",
    "https://[2001:db8::1]:443/": "[2001:db8::1]",
    "ftp://example.com/": None,
    " http://example.com/": None,
    "http:///path": None,
    "": None,
}


def test_pages_are_counted_by_registered_domain(spark):
    rows = [(url, True) for url in PAGES] + [("http://www.example.co.uk", False), (None, False), ("http://a.com", None)]
    pages = spark.createDataFrame(rows, "url string, is_bad boolean")
    suffixes = spark.createDataFrame([("uk",), ("Co.Uk",), ("com",)], "suffix string")
    found = {r.registered_domain: r for r in host_reputation(pages, suffixes).collect()}
    assert set(found) == set(PAGES.values())
    assert sum(r.page_count for r in found.values()) == len(rows) - 1
    shop = found["example.co.uk"]
    assert (shop.page_count, shop.bad_share) == (3, 2 / 3)
    z, n, p = 1.96, 3, 2 / 3
    low = (p + z * z / (2 * n) - z * math.sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n)
    assert math.isclose(shop.bad_share_low, low)


def test_domains_without_bad_pages_have_a_bound_of_zero(spark):
    pages = spark.createDataFrame([("http://a.com", False)], "url string, is_bad boolean")
    row = host_reputation(pages, spark.createDataFrame([], "suffix string")).first()
    assert (row.bad_share, row.bad_share_low) == (0.0, 0.0)
