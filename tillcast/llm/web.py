"""Column expressions for URL normalization and HTML text extraction."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    concat,
    concat_ws,
    greatest,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    transform,
    trim,
    try_url_decode,
    upper,
    when,
)

from tillcast.llm.expressions import let

# Captures scheme, host, port, path and query. User info and the fragment are ignored.
_URL_PATTERN = (
    r"^\s*([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]+)(?::(\d*))?"
    r"(/[^?#]*)?(?:\?([^#]*))?"
)
_DEFAULT_PORTS = ("http:80", "https:443")
_PERCENT_ESCAPE_PATTERN = "%[0-9A-Fa-f]{2}"
# Percent-encoded unreserved characters: digits, letters, "-", ".", "_" and "~".
_UNRESERVED_ESCAPE_PATTERN = "(?i)%(?:3[0-9]|[46][1-9A-F]|[57][0-9A]|2D|2E|5F|7E)"
_TRACKING_PARAMETER_PATTERN = r"(?i)^(?:utm_[a-z]+|fbclid|gclid)(?:=|$)"

# An unclosed element matches to the end of the document.
_INVISIBLE_HTML_PATTERN = (
    r"(?is)<(?:(script|style|title)\b.*?(?:</\1\s*>|\z)|!--.*?(?:-->|\z))"
)
_BLOCK_ELEMENTS = """
    address article aside blockquote body br dd div dl dt figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section table td th tr ul""".split()
# The most common HTML entities. The ampersand must come last to avoid double decoding.
_ENTITIES = {
    "&nbsp;": " ",
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&copy;": "©",
    "&middot;": "·",
    "&amp;": "&",
}


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of an absolute URL without the port, or null if it has no host."""
    return nullif(lower(regexp_extract(url, _URL_PATTERN, 2)), lit(""))


def canonicalize_url(url: Column | str) -> Column:
    """Return the canonical form of an absolute URL, or null for any other input.

    Following RFC 3986, lowercase the scheme and host, decode unreserved characters, uppercase
    other percent escapes, resolve "." and "..", and replace an empty path with "/". Also drop the
    default port, the fragment and tracking parameters, and sort the remaining query parameters.
    """
    scheme, port, path, query = (
        regexp_extract(url, _URL_PATTERN, group) for group in (1, 3, 4, 5)
    )
    scheme = lower(scheme)
    query = let(query, _normalize_percent_encoding)
    path = let(let(path, _normalize_percent_encoding), _remove_dot_segments)
    is_default_port = (port == "") | concat_ws(":", scheme, port).isin(*_DEFAULT_PORTS)
    query_params = F.filter(
        split(query, "&"), lambda p: (p != "") & ~p.rlike(_TRACKING_PARAMETER_PATTERN)
    )
    canonical_query = nullif(array_join(sort_array(query_params), "&"), lit(""))
    return concat(
        scheme,
        lit("://"),
        extract_host(url),
        when(is_default_port, "").otherwise(concat(lit(":"), port)),
        concat_ws("?", path, canonical_query),
    )


def extract_visible_text(html: Column | str) -> Column:
    """Extract visible text from HTML, breaking lines at block elements and dropping blank lines."""
    text = regexp_replace(html, _INVISIBLE_HTML_PATTERN, "")
    text = regexp_replace(
        text, rf"(?i)</?(?:{'|'.join(_BLOCK_ELEMENTS)})\b[^<>]*>", "\n"
    )
    text = regexp_replace(text, r"<[A-Za-z/!?][^<>]*>", "")
    lines = F.filter(split(text, "\n"), lambda line: trim(line) != "")

    def decode_entities(line: Column) -> Column:
        decoded = line
        for entity, character in _ENTITIES.items():
            decoded = replace(decoded, lit(entity), lit(character))
        return when(line.contains("&"), decoded).otherwise(line)

    return array_join(transform(lines, decode_entities), "\n")


def _normalize_percent_encoding(text: Column) -> Column:
    def normalize_token(token: Column) -> Column:
        decoded = when(token.rlike(_UNRESERVED_ESCAPE_PATTERN), try_url_decode(token))
        return decoded.when(
            token.rlike(_PERCENT_ESCAPE_PATTERN), upper(token)
        ).otherwise(token)

    tokens = transform(
        split(text, f"(?={_PERCENT_ESCAPE_PATTERN})|(?<={_PERCENT_ESCAPE_PATTERN})"),
        normalize_token,
    )
    return when(text.contains("%"), array_join(tokens, "")).otherwise(text)


def _remove_dot_segments(path: Column) -> Column:
    """Resolve dot segments in ``path``. The leading empty segment (the root) is never removed."""

    def apply_segment(stack: Column, segment: Column) -> Column:
        parent = F.slice(stack, 1, greatest(size(stack) - 1, lit(1)))
        child = array_append(stack, segment)
        return (
            when(segment == "..", parent).when(segment == ".", stack).otherwise(child)
        )

    segments = split(regexp_replace(path, r"/\.\.?\z", "$0/"), "/")
    resolved = array_join(
        aggregate(segments, array().cast("array<string>"), apply_segment), "/"
    )
    return when(path == "", "/").when(path.contains("/."), resolved).otherwise(path)
