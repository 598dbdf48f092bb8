"""Column expressions for parsing URLs and extracting alias links from HTML."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    coalesce,
    concat,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    translate,
    when,
)

# Comments and scripts are matched only to skip the tags inside them.
_HEAD_TAGS_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*))"
)
_CANONICAL_LINK_PATTERN = r"""(?is)^link(?=.*\srel\s*=\s*["']?\s*canonical\b).*?\shref\s*=\s*["']?([^"'\s]*)"""
_META_REFRESH_PATTERN = r"""(?is)^meta(?=.*\shttp-equiv\s*=\s*["']?refresh\b).*?[;,\s]url\s*=\s*["']?([^"'\s]*)"""


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` up to `/`, `?` or `#`. Empty if missing."""
    return translate(
        _extract_or_empty(url, r"://([^/?#]*)"), ascii_uppercase, ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`. Empty if missing."""
    return _extract_or_empty(url, r"://[^/?#]*([^?#]*)")


def normalize_url(url: Column) -> Column:
    """Normalize a URL to `://` followed by its host, path and query. Null if it has no host."""
    path = coalesce(nullif(extract_path(url), lit("")), lit("/"))
    return concat(
        lit("://"),
        nullif(extract_host(url), lit("")),
        path,
        _extract_or_empty(url, r"://[^?#]*([^#]*)"),
    )


def extract_alias_links(html: Column) -> Column:
    """Extract the unresolved targets of a page's canonical links and meta refreshes."""
    tags = regexp_extract_all(html, lit(_HEAD_TAGS_PATTERN), 1)
    targets = transform(
        tags,
        lambda tag: concat(
            _extract_or_empty(tag, _CANONICAL_LINK_PATTERN),
            _extract_or_empty(tag, _META_REFRESH_PATTERN),
        ),
    )
    return transform(
        array_remove(targets, ""), lambda link: replace(link, lit("&amp;"), lit("&"))
    )


def resolve_url(base: Column, link: Column) -> Column:
    """Resolve an absolute or relative link against the `base` URL."""
    link_path, query_and_fragment = _extract_or_empty(
        link, r"^([^?#]*)"
    ), _extract_or_empty(link, r"(?s)^[^?#]*(.*)")
    base_dir = _extract_or_empty(extract_path(base), r"(?s)^(.*)/")
    path = when(link.startswith("/"), link_path).otherwise(
        concat(base_dir, lit("/"), link_path)
    )
    return (
        when(link.isNull() | link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(
            link.startswith("//"), concat(_extract_or_empty(base, r"^([^:]*:)"), link)
        )
        .when(link.startswith("?"), concat(_extract_or_empty(base, r"^([^?#]*)"), link))
        .when(link_path == "", base)
        .otherwise(
            concat(
                _extract_or_empty(base, r"^([^:]*://[^/?#]*)"),
                _remove_dot_segments(path),
                query_and_fragment,
            )
        )
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        child_path = concat(acc, lit("/"), segment)
        return (
            when(segment == "..", _extract_or_empty(acc, r"(?s)^(.*)/"))
            .when(segment == ".", acc)
            .otherwise(child_path)
        )

    terminated_path = regexp_replace(path, r"/\.\.?\z", "$0/")
    return aggregate(
        split(substr(terminated_path, lit(2)), "/"), lit(""), apply_segment
    )


def _extract_or_empty(text: Column, pattern: str) -> Column:
    return coalesce(regexp_extract(text, pattern, 1), lit(""))
