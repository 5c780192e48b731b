"""Finding elements and their text in HTML, as Spark column expressions.

Pages are not parsed into trees. An element is found by a regular
expression on its tag and one whole token of its class attribute, after
comments, scripts and styles are removed; its text is its inner HTML with
tags dropped (no separator), entities decoded and Unicode whitespace trimmed
at both ends. A row without a closing tag ends, as in a browser, where the next
row of its table starts or the table ends. Only tables that hold other tables
are read tag by tag, in one pass.
"""

from __future__ import annotations

import html as _html
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, StringType

# Markup that is never page content: comments, scripts and style sheets.
NOISE = r"(?is)<(?:!--.*?--|script\b.*?</script\s*|style\b.*?</style\s*)>"
# The opening tag of an element by tag and one whole, case-sensitive class token.
OPENING = r"""<{tag}\b[^>]*\sclass\s*=\s*["'](?:[^"']*\s)?(?-i:{cls})(?:\s[^"']*)?["'][^>]*>"""
# Everything up to the closing tag, as group 1; only a `<` is looked at closely.
INNER = r"((?:[^<]++|<(?!/{tag}\s*>))*+)</{tag}\s*>"
# Any span; group 1 is the inner HTML.
SPAN = r"(?i)<span\b[^>]*>" + INNER.format(tag="span")
# A table row up to its closing tag, the next row or the end; group 1 is the inner HTML.
ROW = r"(?i)<tr\b(?:(?:[^<>]++|<(?!/?tr\b))*+>)?+((?:[^<]++|<(?!tr\b|/tr\s*>))*+)"
# An opening or closing tag.
TAG = r"</?[A-Za-z][^>]*>"
# Unicode whitespace (plus the four separator controls Python also strips) at either end.
EDGE = r"(?U)\A[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z"


def element_pattern(tag: str, cls: str) -> str:
    return "(?i)" + OPENING.format(tag=tag, cls=re.escape(cls)) + INNER.format(tag=tag)


def strip_noise(html: Column) -> Column:
    return F.regexp_replace(html, F.lit(NOISE), F.lit(""))


def elements(html: Column, tag: str, cls: str) -> Column:
    """Inner HTML of every `tag` element whose class has the token `cls`, in order."""
    return F.regexp_extract_all(html, F.lit(element_pattern(tag, cls)), 1)


def all_matches(html: Column, pattern: str) -> Column:
    return F.regexp_extract_all(html, F.lit(pattern), 1)


@pandas_udf(StringType())
def up_to_own_end(rest: pd.Series) -> pd.Series:
    """What follows a table's opening tag, up to the closing tag of that table."""

    def cut(text: str) -> str:
        depth = 1
        for tag in _TABLE_TAG.finditer(text):
            depth += -1 if tag[1] else 1
            if depth == 0:
                return text[: tag.start()]
        return text

    return rest.map(lambda text: text if text is None else cut(text))


@pandas_udf(ArrayType(StringType()))
def nested_rows(table: pd.Series) -> pd.Series:
    """Inner HTML of every row of a table and of the tables in it, in the order they start."""

    def rows(text: str) -> list[str]:
        found: list[list[int]] = []
        current: list[int | None] = [None]  # the open row of each open table

        def end(at: int) -> None:
            if current[-1] is not None:
                found[current[-1]][1] = at
                current[-1] = None

        for tag in _ROW_TAG.finditer(text):
            if tag[2].lower() == "tr":
                end(tag.start())
                if not tag[1]:
                    current[-1] = len(found)
                    found.append([tag.end(), len(text)])
            elif not tag[1]:
                current.append(None)
            elif len(current) > 1:
                end(tag.start())
                current.pop()
        return [text[start:stop] for start, stop in found]

    return table.map(lambda text: text if text is None else rows(text))


_TABLE_TAG = re.compile(r"<(/?)table\b[^>]*>", re.IGNORECASE)
_ROW_TAG = re.compile(r"<(/?)(tr|table)\b[^>]*>", re.IGNORECASE)
HOLDS_TABLE = r"(?i)<table\b"


def first_table(html: Column, cls: str, tables: Column | None = None) -> Column:
    """Inner HTML of the first table whose class has the token `cls`, with any tables inside it.

    `tables` is what `elements` finds for it, where that is at hand.
    """
    opening = OPENING.format(tag="table", cls=re.escape(cls))
    short = first(elements(html, "table", cls) if tables is None else tables)
    rest = F.when(short.rlike(HOLDS_TABLE), F.regexp_replace(html, rf"(?is)\A.*?{opening}", ""))
    return F.coalesce(up_to_own_end(rest), short)


def table_rows(table: Column) -> Column:
    """Inner HTML of every row in document order; a row around a nested table comes before the rows in it."""
    nested = table.rlike(HOLDS_TABLE)
    return F.coalesce(nested_rows(F.when(nested, table)), F.when(~nested, all_matches(table, ROW)))


def first(array: Column) -> Column:
    """First element, or null for an empty or null array."""
    return F.get(array, 0)


def drop_tags(fragment: Column) -> Column:
    return F.when(fragment.contains("<"), F.regexp_replace(fragment, F.lit(TAG), F.lit(""))).otherwise(fragment)


@pandas_udf(StringType())
def decode_entities(text: pd.Series) -> pd.Series:
    """HTML character references decoded as a browser does (`&nbsp;` is U+00A0)."""
    return text.map(lambda s: _html.unescape(s) if isinstance(s, str) and "&" in s else s)


def strip_text(text: Column) -> Column:
    """Trim Unicode whitespace at both ends; inner spaces are kept.

    Most texts begin and end with a visible ASCII character, and need no search.
    `text` is used several times, so it should be a column of its own.
    """
    clean = F.substring(text, 1, 1).between("!", "~") & F.substring(text, -1, 1).between("!", "~")
    return F.when(clean, text).otherwise(F.regexp_replace(text, F.lit(EDGE), F.lit("")))


def untrimmed_text(fragment: Column) -> Column:
    """The text of an element's inner HTML: tags dropped, entities decoded. Only texts with entities go to Python."""
    decoded = decode_entities(F.when(fragment.contains("&"), drop_tags(fragment)))
    return F.coalesce(decoded, drop_tags(fragment))


def element_text(fragment: Column) -> Column:
    """The text of an element's inner HTML: tags dropped, entities decoded, trimmed."""
    return strip_text(untrimmed_text(fragment))
