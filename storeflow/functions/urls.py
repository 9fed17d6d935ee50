"""Plain-text URL splitting that tolerates missing schemes and app links.

These follow simple text rules rather than ``parse_url``: a host is found
without a scheme, the port and case are kept, paths carry no leading slash
and keep any ``#fragment``, and parameter lookup is a plain substring match
(``id=`` also matches inside ``uid=``) with no decoding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scheme prefixes removed before taking the host, and before taking the path.
HOST_SCHEMES = ["android-app://", "http://", "https://"]
PATH_SCHEMES = ["http://", "https://"]


def _strip(col: Column, prefixes: list[str]) -> Column:
    for p in prefixes:
        col = F.replace(col, F.lit(p), F.lit(""))
    return col


def url_host(url: Column | str) -> Column:
    """Host of a URL: schemes removed, cut at the first '/' and then '?'."""
    u = F.col(url) if isinstance(url, str) else url
    stripped = _strip(u, HOST_SCHEMES)
    before_slash = F.substring_index(stripped, "/", 1)
    return F.substring_index(before_slash, "?", 1)


def url_path(url: Column | str) -> Column:
    """Path of a URL without its leading slash, cut at the first '?'.

    With no '/', the path is '' when the text has a '?', else the whole text.
    """
    u = F.col(url) if isinstance(url, str) else url
    stripped = _strip(u, PATH_SCHEMES)
    slash = F.instr(stripped, "/")
    after_slash = F.substring(stripped, slash + 1, 2147483647)
    with_slash = F.substring_index(after_slash, "?", 1)
    without_slash = F.when(F.instr(stripped, "?") > 0, F.lit("")).otherwise(stripped)
    return F.when(slash > 0, with_slash).otherwise(without_slash)


def url_parameter(url: Column | str, parameter: str) -> Column:
    """Raw text after the first ``parameter=`` up to '&'; NULL if absent or empty."""
    u = F.col(url) if isinstance(url, str) else url
    key = f"{parameter}="
    pos = F.instr(u, key)
    rest = F.substring(u, pos + len(key), 2147483647)
    value = F.substring_index(rest, "&", 1)
    return F.when(pos > 0, F.nullif(value, F.lit("")))
