"""Column expressions to parse, normalize and resolve URLs, and to extract them from HTML."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_sort,
    coalesce,
    concat,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    translate,
    trim,
    when,
)

_URL_PARTS_PATTERN = r"(?s)://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Query parameters used only for traffic attribution.
_TRACKING_PARAM_PATTERN = r"^(utm_[a-z]+|gclid|fbclid|msclkid)(=|$)"
# Comments and scripts are matched too, so that tags inside them are skipped.
_HEAD_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+))"
)


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A to Z."""
    return translate(_part(url, 1), _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``.

    Both host and path are empty if the URL is null or has no ``://``.
    """
    return _part(url, 2)


def normalize_url(url: Column) -> Column:
    """Return a normalized key shared by equivalent URLs, or null if the URL has no host.

    Drops the scheme, default port, fragment and tracking parameters, and sorts the remaining
    query parameters.
    """
    host = regexp_replace(url_host(url), r":(80|443)\z", "")
    path = regexp_replace(url_path(url), r"\A\z", "/")
    params = F.filter(
        split(_part(url, 3), "&"),
        lambda param: ~param.rlike(f"{_TRACKING_PARAM_PATTERN}|^$"),
    )
    query = array_join(array_sort(params), "&")
    return concat(nullif(host, lit("")), path, lit("?"), query)


def extract_canonical_and_refresh_urls(html: Column) -> Column:
    """Extract the unresolved URLs from a page's canonical links and meta refresh redirects."""

    def extract_reference(tag: Column) -> Column:
        refresh_pattern = r"""(?is)^[\s\d.]*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]*)"""
        return when(
            tag.rlike(r"""(?is)^link.*\srel\s*=\s*['"]?canonical\b"""),
            _extract_attribute(tag, "href"),
        ).when(
            tag.rlike(r"""(?is)^meta.*\shttp-equiv\s*=\s*['"]?refresh\b"""),
            regexp_extract(_extract_attribute(tag, "content"), refresh_pattern, 1),
        )

    references = transform(
        regexp_extract_all(html, lit(_HEAD_TAG_PATTERN), 1), extract_reference
    )
    cleaned = transform(
        references, lambda ref: replace(trim(ref), lit("&amp;"), lit("&"))
    )
    return array_distinct(F.filter(cleaned, lambda ref: ref != ""))


def resolve_url(reference: Column, base: Column) -> Column:
    """Resolve ``reference`` against the ``base`` URL to an absolute URL."""
    reference_path = regexp_extract(reference, r"^[^?#]*", 0)
    base_dir = regexp_extract(url_path(base), r"(?s)^(.*)/", 1)
    path = (
        when(reference_path == "", url_path(base))
        .when(reference_path.startswith("/"), reference_path)
        .otherwise(concat(base_dir, lit("/"), reference_path))
    )
    origin = regexp_extract(base, r"(?s)^.*?://[^/?#]*", 0)
    query_and_fragment = regexp_extract(reference, r"(?s)[?#].*", 0)
    return (
        when(reference.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), reference)
        .when(reference.startswith("//"), concat(lit("https:"), reference))
        .otherwise(concat(origin, _remove_dot_segments(path), query_and_fragment))
    )


def _part(url: Column, group: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PARTS_PATTERN, group), lit(""))


def _extract_attribute(tag: Column, name: str) -> Column:
    value = regexp_extract(tag, rf"""(?is)\s{name}\s*=\s*("[^"]*|'[^']*|\S*)""", 1)
    return regexp_replace(value, "^['\"]", "")


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment == "..", regexp_replace(acc, r"/[^/]*\z", ""))
            .when(segment == ".", acc)
            .otherwise(concat(acc, lit("/"), segment))
        )

    padded_path = regexp_replace(path, r"(/\.\.?)\z", "$1/")
    return aggregate(
        regexp_extract_all(padded_path, lit("/([^/]*)"), 1), lit(""), apply_segment
    )
