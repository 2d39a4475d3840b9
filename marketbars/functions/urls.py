"""Lenient decoding of request URLs. ``parse_url`` rejects malformed URLs that web servers accept."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_form(text: Column) -> Column:
    """Decode a query parameter name or value. ``+`` becomes a space and malformed escapes are left unchanged."""
    return F.url_decode(F.regexp_replace(text, "%(?![0-9A-Fa-f]{2})", "%25"))


def decode_path(text: Column) -> Column:
    """Percent-decode a URI path, treating ``+`` as a literal."""
    return decode_form(F.replace(text, F.lit("+"), F.lit("%2B")))


def url_path(url: Column) -> Column:
    return F.substring_index(url, "?", 1)


def get_query_param(url: Column, name: str) -> Column:
    """Return the first decoded value of query parameter ``name``: empty if it has no ``=``, null if missing.

    ``name`` must contain only ASCII letters, digits and underscores; the URL may percent-encode any of them.
    """
    name_pattern = "".join(f"(?:{char}|%(?i:{ord(char):02x}))" for char in name)
    query = F.concat(F.lit("&"), F.substr(url, F.length(url_path(url)) + 2))
    param = F.regexp_substr(query, F.lit(rf"&{name_pattern}(?:=[^&]*+|(?=&)|\z)"))
    return decode_form(F.regexp_replace(param, r"\A[^=]*+=?", ""))
