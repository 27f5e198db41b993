"""Parts of a url as column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from actimetry.llm.text import lower_ascii

#: Suffixes of two labels under which sites are registered.
TWO_LABEL_SUFFIXES = (
    "ac.uk co.uk gov.uk org.uk com.au net.au org.au co.nz com.br com.cn com.mx com.tr co.in co.jp ne.jp or.jp co.kr co.za"
).split()


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty without ``://``."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def _last_labels(host: Column, count: int) -> Column:
    return F.substring_index(host, ".", -count)


def url_suffix(host: Column, two_labels: Sequence[str] = TWO_LABEL_SUFFIXES) -> Column:
    """The suffix under which the host's site is registered, such as ``com`` or ``co.uk``."""
    return F.when(_last_labels(host, 2).isin(*two_labels), _last_labels(host, 2)).otherwise(_last_labels(host, 1))


def registered_domain(host: Column, two_labels: Sequence[str] = TWO_LABEL_SUFFIXES) -> Column:
    """The suffix and the label before it; a host of digits and dots is its own domain."""
    named = F.when(_last_labels(host, 2).isin(*two_labels), _last_labels(host, 3)).otherwise(_last_labels(host, 2))
    return F.when(host.rlike(r"^[0-9.:]*$"), host).otherwise(named)
