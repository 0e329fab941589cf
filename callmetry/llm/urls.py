"""Column expressions for parsing and normalizing URLs. All of them accept malformed input."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
)

from callmetry.llm.expressions import ascii_lower, empty_if_null

_HOST_PATH_QUERY_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"

# Tracking query parameters, which do not affect page content.
_TRACKING_PARAM_PATTERN = r"^(?:utm_[a-z]+|fbclid|gclid|msclkid)(?:=|$)"


def host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, or an empty string if there is none.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``.
    """
    return ascii_lower(_part(url, 1))


def path(url: Column) -> Column:
    """Extract the path, up to ``?`` or ``#``; empty if the URL is null or lacks ``://``."""
    return _part(url, 2)


def canonicalize_url(url: Column) -> Column:
    """Return the canonical URL, such as ``example.com/a?x=1``, or null if there is no host.

    Removes the scheme, user info, default port, leading ``www``, fragment, tracking parameters,
    and repeated or trailing slashes, and sorts the query parameters.
    """
    return concat(nullif(_canonical_host(url), lit("")), _canonical_path_and_query(url))


def reversed_host_key(url: Column) -> Column:
    """Return the canonical URL as a SURT-style key, such as ``com,example)/a?x=1``.

    This sorts a domain next to its subdomains. Whitespace and control characters become ``%20``.
    All URLs without a host share one key.
    """
    labels = array_join(reverse(split(_canonical_host(url), r"\.")), ",")
    host_key = regexp_replace(labels, r"^([^,:]*)(:[0-9]+)(,.*)$", "$1$3$2")
    return regexp_replace(
        concat(host_key, lit(")"), _canonical_path_and_query(url)),
        r"[\x00-\x20]",
        "%20",
    )


def _canonical_host(url: Column) -> Column:
    return regexp_replace(host(url), r"^(?:.*@)?(?:www\.)?|\.?(?::80|:443|:)?$", "")


def _canonical_path_and_query(url: Column) -> Column:
    collapsed_path = regexp_replace(path(url), "/++", "/")
    query_params = F.filter(
        split(_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = nullif(array_join(sort_array(query_params), "&"), lit(""))
    return concat_ws("?", concat(lit("/"), btrim(collapsed_path, lit("/"))), query)


def _part(url: Column, group: int) -> Column:
    return regexp_extract(empty_if_null(url), _HOST_PATH_QUERY_PATTERN, group)
