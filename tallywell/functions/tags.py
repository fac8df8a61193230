"""Attributes of single HTML tags, read with built-in functions alone."""

from __future__ import annotations

import json
import re
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_position,
    array_remove,
    coalesce,
    concat,
    concat_ws,
    conv,
    decode,
    from_json,
    get,
    lit,
    lower,
    lpad,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    try_element_at,
    unhex,
    when,
    zip_with,
)

from tallywell.functions import ColumnOrName

_NON_CONTENT_PATTERN = r"<!--.*?(?:-->|\z)|<(script|style)(?=[\s/>]).*?(?:</\1\s*>|\z)"
_TAG_BODY_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_ATTRIBUTE_PATTERN = r"""([^\s/=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
# Inside an attribute only a terminated reference counts, so that "?a=1&region=2" survives.
_CHAR_REFERENCE_PATTERN = r"&(#?\w++);"
# A map is searched from its start, so the references that HTML itself needs come first.
_NAMED_ENTITIES = dict.fromkeys(["amp", "quot", "lt", "gt"]) | {
    name[:-1]: text for name, text in html5.items() if name.endswith(";")
}


def extract_start_tags(html: ColumnOrName, name: str) -> Column:
    """The attribute text of each start tag of a name. Comments, scripts and styles hold none."""
    wanted = rf"<{re.escape(name)}(?=[\s/>])({_TAG_BODY_PATTERN})"
    pattern = rf"(?is){_NON_CONTENT_PATTERN}|{wanted}|<[a-z]{_TAG_BODY_PATTERN}"
    return array_remove(regexp_extract_all(html, lit(pattern), 2), "")


def get_attribute(tag: Column, name: str) -> Column:
    """An attribute of one of :func:`start_tags`, without its quotes; null if it is absent."""
    names = regexp_extract_all(lower(tag), lit(_ATTRIBUTE_PATTERN), 1)
    values = regexp_extract_all(tag, lit(_ATTRIBUTE_PATTERN), 2)
    value = get(values, array_position(names, name).cast("int") - 1)
    return regexp_replace(value, r"""(?s)\A(["'])(.*)\1\z""", "$2")


def has_class(tag: Column, name: str) -> Column:
    """Whether one of :func:`start_tags` has a class among its classes."""
    return array_contains(split(get_attribute(tag, "class"), r"\s+"), name)


def get_first_attribute(
    html: ColumnOrName, tag: str, name: str, having: tuple[str, str]
) -> Column:
    """The decoded attribute ``name`` of the first tag that has a given attribute and value."""
    key, value = having
    tags = F.slice(
        F.filter(
            extract_start_tags(html, tag), lambda t: get_attribute(t, key) == value
        ),
        1,
        1,
    )
    return get(
        transform(
            transform(tags, lambda t: get_attribute(t, name)), decode_char_references
        ),
        0,
    )


def decode_char_references(value: Column) -> Column:
    """An attribute's value with its named and numbered character references resolved."""
    references = transform(
        regexp_extract_all(value, lit(_CHAR_REFERENCE_PATTERN), 1),
        _resolve_char_reference,
    )
    pieces = zip_with(
        split(value, _CHAR_REFERENCE_PATTERN),
        references,
        lambda a, b: concat_ws("", a, b),
    )
    return array_join(pieces, "")


def _resolve_char_reference(reference: Column) -> Column:
    names = from_json(lit(json.dumps(_NAMED_ENTITIES)), "map<string, string>")
    named = try_element_at(names, reference)
    digits = coalesce(
        conv(regexp_extract(reference, r"\A#0*([0-9]{1,7})\z", 1), 10, 16),
        conv(regexp_extract(reference, r"(?i)\A#x0*([0-9a-f]{1,6})\z", 1), 16, 16),
    )
    code = lpad(digits, 8, "0")
    is_character = code.between("00000001", "0010FFFF") & ~code.between(
        "0000D800", "0000DFFF"
    )
    numbered = decode(unhex(when(is_character, code)), "UTF-32")
    return coalesce(numbered, named, concat(lit("&"), reference, lit(";")))
