"""SQL expressions for parsing and canonicalizing URLs."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    translate,
    when,
)

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Tracking query parameters, which don't affect page content.
_TRACKING_PARAMETER_PATTERN = r"^(utm_[a-z]+|fbclid|gclid|msclkid)(=|\z)"


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if there is no host."""
    return _extract_url_part(url, 2)


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strips the scheme, user info, default port, leading ``www.``, trailing dot on the host, repeated and
    trailing slashes, tracking parameters and fragment. The remaining query parameters are sorted.
    """
    host = regexp_replace(
        extract_host(url), r"(?s)\A(.*@)?(www\.)?|\.?(:(80|443)?)?\z", ""
    )
    path = regexp_replace(extract_path(url), r"/(?=/|\z)", "")
    parameters = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAMETER_PATTERN),
    )
    query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    return when(host != "", concat_ws("?", concat(host, path), query))


def _extract_url_part(url: Column, group_index: int) -> Column:
    return regexp_extract(
        coalesce(url.cast("string"), lit("")), _URL_PARTS_PATTERN, group_index
    )
