"""Extract language signals from a raw web page's visible text, markup and URL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartlore.llm.language_profiles import language_code

# Each pattern runs in linear time, even on unclosed markup.
_INVISIBLE_HTML_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<(script|style)\b.*?(?:</\1\s*>|\z)"
_BOILERPLATE_HTML_PATTERN = r"(?i)<(nav|footer|aside)\b(?:[^<]++|<(?!/?\1\b))*+</\1\s*>"
_ACCENTED_ENTITY_PATTERN = (
    r"&([A-Za-z])(?:acute|grave|circ|uml|tilde|cedil|ring|slash);"
)
_TAG_OR_ENTITY_PATTERN = r"<[^<>]*+>|&#?\w{1,32};"

_LANGUAGE_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*+=\s*+["']?([\w-]+)""",
    r"""(?i)<meta\b(?=[^<>]*?(?:content-language|og:locale["']))[^<>]*?\scontent\s*+=\s*+["']?([\w-]+)""",
)

_HOST_PATTERN = (
    r"^\s*(?:[a-z][a-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:.\s])"
)

# A registered name plus its public suffix, which may have two labels, as in "co.uk".
_DOMAIN_PATTERN = (
    r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[a-z][^.]*))$"
)


def extract_visible_text(html: Column) -> Column:
    """Strip markup, scripts, menus and footers, which are often in a different language from the main content."""
    content = F.regexp_replace(
        F.regexp_replace(html, _INVISIBLE_HTML_PATTERN, " "),
        _BOILERPLATE_HTML_PATTERN,
        " ",
    )
    return F.regexp_replace(
        F.regexp_replace(content, _ACCENTED_ENTITY_PATTERN, "$1"),
        _TAG_OR_ENTITY_PATTERN,
        " ",
    )


def extract_declared_language(html: Column) -> Column:
    """Return the language declared on the ``html`` element, falling back to a ``meta`` element, then null."""
    return F.coalesce(
        *(
            language_code(F.regexp_extract(html, pattern, 1))
            for pattern in _LANGUAGE_PATTERNS
        )
    )


def extract_host(url: Column) -> Column:
    """Return a URL's lowercase host, or an empty string if unknown. Also accepts a bare host or source name."""
    return F.regexp_extract(
        F.lower(F.coalesce(url.cast("string"), F.lit(""))), _HOST_PATTERN, 1
    )


def extract_domain(host: Column) -> Column:
    """Return the host's registered domain, or an empty string for an IP address or a name without a dot."""
    return F.regexp_extract(host, _DOMAIN_PATTERN, 1)


def extract_tld(host: Column) -> Column:
    """Return the host's top-level domain, or an empty string for an IP address or a name without a dot."""
    return F.regexp_extract(host, r"\.([a-z][^.]*)$", 1)
