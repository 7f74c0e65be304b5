"""Extract links from HTML with a single regular expression, so that parsing runs inside the JVM."""

import html
import sys
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    conv,
    decode,
    length,
    lit,
    lower,
    lpad,
    regexp_extract,
    regexp_extract_all,
    substring,
    transform,
    try_element_at,
    unhex,
    when,
)

from cabcordon.functions.arithmetic import collection_literal

# Quantifiers are possessive and unclosed constructs match to the end of the page, so matching takes linear time and
# needs no backtracking stack, even on very long or malformed HTML.
_SPACE = r"[ \t\n\f\r]"
_TAG_NAME_END = r"(?=[ \t\n\f\r/>])"
_ATTRIBUTE_SEPARATOR = r"[ \t\n\f\r/]*+"
_ATTRIBUTE_VALUE = r"""(?:"[^"]*+"?+|'[^']*+'?+|[^ \t\n\f\r>]*+)"""
_ASSIGN = rf"{_SPACE}*+={_SPACE}*+"
_ATTRIBUTE = rf"[^>][^ \t\n\f\r/>=]*+(?:{_ASSIGN}{_ATTRIBUTE_VALUE})?+"
_TAG_REST = rf"(?:{_ATTRIBUTE_SEPARATOR}{_ATTRIBUTE})*+{_ATTRIBUTE_SEPARATOR}"

# Constructs that can follow an opening angle bracket.
_COMMENT = r"!--(?:-?>|.*?(?:--!?>|\z))"
_RAW_TEXT = "|".join(
    rf"{tag}{_TAG_NAME_END}{_TAG_REST}.*?(?:</{tag}{_TAG_NAME_END}|\z)"
    for tag in ("script", "style")
)
_ANCHOR = rf"a{_TAG_NAME_END}(?:{_ATTRIBUTE_SEPARATOR}(?!href{_ASSIGN}){_ATTRIBUTE})*+{_ATTRIBUTE_SEPARATOR}href{_ASSIGN}((?>{_ATTRIBUTE_VALUE})){_TAG_REST}>"
_TAG_WITH_ATTRIBUTES = rf"[a-z][^ \t\n\f\r/<>]*+(?!>){_TAG_REST}"

# Also consume constructs that may contain anchor-like text, to avoid false positives. Only real anchors are captured.
_MARKUP = f"<(?is:{_ANCHOR}|{_COMMENT}|{_RAW_TEXT}|{_TAG_WITH_ATTRIBUTES})"

# In an attribute, a named entity without a semicolon is not decoded before "=", as in the query string "?a=1&copy=2".
_ENTITY_OR_TEXT = "&#[0-9]++;?|&#[xX][0-9a-fA-F]++;?|&[a-zA-Z0-9]*+[;=]?|[^&]++"

# HTML interprets these code points as Windows-1252.
_WINDOWS_1252 = {code: html.unescape(f"&#{code};") for code in range(0x80, 0xA0)}


def extract_raw_hrefs(page: Column | str) -> Column:
    """Extract the raw ``href`` value of each anchor, including quotes, in document order."""
    return array_remove(regexp_extract_all(page, lit(_MARKUP), 1), "")


def unquote(value: Column) -> Column:
    """Strip the enclosing quotes from an attribute value."""
    is_quoted = value.startswith('"') | value.startswith("'")
    return when(is_quoted, substring(value, 2, length(value) - 2)).otherwise(value)


def decode_entities(value: Column) -> Column:
    """Decode HTML entities such as ``&amp;``, ``&#45;`` and ``&#x2d;`` in an attribute value."""
    named_entities = collection_literal(
        {f"&{name}": text for name, text in html5.items()}, "map<string, string>"
    )

    def decode_token(token: Column) -> Column:
        return (
            when(token.startswith("&#"), _decode_numeric_entity(token))
            .when(
                token.startswith("&"),
                coalesce(try_element_at(named_entities, token), token),
            )
            .otherwise(token)
        )

    tokens = regexp_extract_all(value, lit(_ENTITY_OR_TEXT), 0)
    return when(
        value.contains("&"), array_join(transform(tokens, decode_token), "")
    ).otherwise(value)


def _decode_numeric_entity(entity: Column) -> Column:
    digits = regexp_extract(entity, "&#[xX]?0*([0-9a-fA-F]+)", 1)
    decimal = when(lower(entity).startswith("&#x"), conv(digits, 16, 10)).otherwise(
        digits
    )
    code = when(length(digits) <= len(str(sys.maxunicode)), decimal.cast("int"))
    first = min(_WINDOWS_1252)
    last = max(_WINDOWS_1252)
    is_valid_code = code.between(1, sys.maxunicode) & ~code.between(0xD800, 0xDFFF)
    return (
        when(
            code.between(first, last),
            collection_literal(list(_WINDOWS_1252.values()), "array<string>")[
                code - first
            ],
        )
        .when(is_valid_code, decode(unhex(lpad(F.hex(code), 8, "0")), "UTF-32"))
        .otherwise("\N{REPLACEMENT CHARACTER}")
    )
