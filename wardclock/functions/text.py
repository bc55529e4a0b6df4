"""Unicode-aware text cleaning. Spark's `trim` and `initcap` treat only the ASCII space as whitespace.

Most values are already clean, so the functions run a cheap check first and rewrite only the values that fail it.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    initcap,
    lit,
    lower,
    regexp_replace,
    rlike,
    substring,
    trim,
    when,
)

from wardclock.functions.columns import ColumnOrName, as_column

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_MARKED_SPACE = "\x01 "


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Return whether the entire text matches a Java regular expression."""
    return rlike(text, lit(rf"\A(?:{pattern})\z"))


def replace(text: ColumnOrName, search: str, replacement: str) -> Column:
    """Replace every occurrence of the literal string `search` with `replacement`."""
    return F.replace(text, lit(search), lit(replacement))


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string.

    Wrapping an expensive expression in this also prevents a join from re-evaluating it for a null check.
    """
    return coalesce(text, lit(""))


def strip(text: ColumnOrName) -> Column:
    """Trim leading and trailing whitespace, treating null as an empty string."""
    text = as_column(text)
    has_visible_ends = text.between("!", "~") & substring(text, -1, 1).between("!", "~")
    return null_to_empty(
        when(has_visible_ends, text).otherwise(btrim(text, lit(WHITE_SPACE)))
    )


def is_blank(text: ColumnOrName) -> Column:
    """Return whether the text is null, empty or only whitespace."""
    return matches(null_to_empty(text), r"(?U)\s*+")


def is_plain_ascii(text: ColumnOrName) -> Column:
    """Return whether the text is all printable ASCII, which excludes any whitespace other than spaces."""
    return matches(text, "[ -~]*")


def normalise_name(name: ColumnOrName) -> Column:
    """Normalise a name for comparison: trim, lowercase and collapse whitespace to single spaces."""
    name = as_column(name)
    single_spaced = when(is_plain_ascii(name) & ~name.contains("  "), name)
    return null_to_empty(
        lower(trim(single_spaced.otherwise(regexp_replace(name, r"(?U)\s+", " "))))
    )


def title_case(text: ColumnOrName) -> Column:
    """Convert to title case: lowercase every letter that follows a letter, and uppercase the others.

    `initcap` treats only spaces as word boundaries, so a sentinel and a space are inserted after
    all other non-letters before the call and removed afterwards.
    """
    text = as_column(text)
    delimited = regexp_replace(text, r"[^\p{L} ]", "$0" + _MARKED_SPACE)
    return (
        when(matches(text, r"\p{Lu}\p{Ll}*(?:[ -]\p{Lu}\p{Ll}*)*+"), text)
        .when(matches(text, "[A-Za-z ]*"), initcap(text))
        .otherwise(replace(initcap(delimited), _MARKED_SPACE, ""))
    )


def display_name(key: ColumnOrName, replacements: Iterable[tuple[str, str]]) -> Column:
    """Format a hospital key for reports by converting it to title case, then applying the replacements."""
    name = title_case(key)
    for search, replacement in replacements:
        name = replace(name, search, replacement)
    return name
