"""Column expressions that prepare raw dump XML for Spark's XML parser.

Dump records use named HTML entities (``&uuml;``) that a plain XML parser
rejects, and titles carry inline markup (``<i>k</i>``) whose text must be
kept.  Both are rewritten inside the JVM before ``from_xml`` runs.
"""

from __future__ import annotations

import html.entities
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Entities every XML parser understands on its own; they are left untouched.
XML_BUILTIN_ENTITIES = ("amp", "lt", "gt", "quot", "apos")
# Inline formatting tags removed from text fields, keeping their text.
INLINE_TAGS = ("i", "sub", "sup", "tt")

_ENTITY_HEAD = r"\A([A-Za-z][A-Za-z0-9]*);"
_INLINE_TAG_RE = r"</?(?:" + "|".join(INLINE_TAGS) + r")(?:\s[^<>]*)?/?>"
_ROOT_RE = r"\A\s*<([A-Za-z_][A-Za-z0-9_.:-]*)"
_START_TAG = (r"<[A-Za-z_][A-Za-z0-9_.:-]*+(?:\s++[A-Za-z_][A-Za-z0-9_.:-]*+\s*+=\s*+"
              r"(?:\"[^\"<]*+\"|'[^'<]*+'))*+\s*+")
# The whole first element, closed by its own tag or by the first closing tag of its name
# (record kinds never nest in themselves).
_ELEMENT_RE = rf"(?s)\A\s*+(?:{_START_TAG}/>|<([A-Za-z_][A-Za-z0-9_.:-]*+).*?</\1\s*+>)"
_NOTHING_RE = r"(?s)\A\s*+(?:<!--.*?-->\s*+)*+\z"


@lru_cache(maxsize=1)
def _entity_texts() -> tuple[str, str]:
    """``name=references`` lists of the HTML 4 entities and of those that only HTML 5 names."""
    old, new = [], []
    for entity, text in sorted(html.entities.html5.items()):
        name = entity.removesuffix(";")
        if entity == name or name in XML_BUILTIN_ENTITIES:  # the table repeats some names without semicolon
            continue
        group = old if name in html.entities.name2codepoint else new
        group.append(f"{name}={''.join(f'&#{ord(c)};' for c in text)}")
    return ",".join(old), ",".join(new)


def entity_reference(name: Column) -> Column:
    """Numeric references for an entity name, null for an unknown one.

    Both maps are constants; the long one is searched only for names that the
    short one lacks.
    """
    old, new = (F.str_to_map(F.lit(text), F.lit(","), F.lit("=")) for text in _entity_texts())
    return F.coalesce(F.try_element_at(old, name), F.try_element_at(new, name))


def decode_named_entities(xml: Column | str) -> Column:
    """Rewrite named HTML entities as numeric references; leave everything else as is.

    The text is split at ``&``; each piece that starts with a known entity name
    and ``;`` has the name swapped for its numeric form.  Rows without ``&``
    skip the work entirely.
    """
    xml = F.col(xml) if isinstance(xml, str) else xml
    parts = F.split(xml, "&", -1)

    def fix(piece: Column) -> Column:
        name = F.regexp_extract(piece, _ENTITY_HEAD, 1)
        ref = entity_reference(name)
        return F.when(
            (name != F.lit("")) & ref.isNotNull(),
            F.concat(ref, piece.substr(F.length(name) + 2, F.lit(1 << 30))),
        ).otherwise(F.concat(F.lit("&"), piece))

    rest = F.transform(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), fix)
    decoded = F.array_join(F.concat(F.array(F.element_at(parts, 1)), rest), "")
    return F.when(xml.contains("&"), decoded).otherwise(xml)


def strip_inline_tags(xml: Column | str) -> Column:
    """Remove inline formatting tags (i, sub, sup, tt) but keep the text inside them."""
    xml = F.col(xml) if isinstance(xml, str) else xml
    return F.regexp_replace(xml, _INLINE_TAG_RE, "")


def root_element(xml: Column | str) -> Column:
    """Name of the record's root element (``article``, ``inproceedings``, ...)."""
    xml = F.col(xml) if isinstance(xml, str) else xml
    return F.nullif(F.regexp_extract(xml, _ROOT_RE, 1), F.lit(""))


def start_tag(xml: Column) -> Column:
    """The root's start tag as an empty element (``<article key="..."/>``), whatever follows it."""
    return F.concat(F.regexp_extract(xml, rf"\A\s*+({_START_TAG})/?>", 1), F.lit("/>"))


def nothing_after_root(xml: Column) -> Column:
    """Whether only white space and comments follow the root element."""
    return F.regexp_replace(xml, _ELEMENT_RE, "").rlike(_NOTHING_RE)


def last_nonempty(values: Column | str) -> Column:
    """Last non-empty text of a repeated child element; '' when none."""
    values = F.col(values) if isinstance(values, str) else values
    kept = F.filter(F.coalesce(values, F.array().cast("array<string>")),
                    lambda x: x.isNotNull() & (x != F.lit("")))
    return F.coalesce(F.try_element_at(kept, F.lit(-1)), F.lit(""))
