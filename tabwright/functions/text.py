"""Text normalization and tag list parsing."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, get, lit, lower, split, transform

# Characters with the Unicode White_Space property. Spark's ``trim`` removes only the ASCII space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase text for name matching, replacing null with an empty string."""
    return coalesce(lower(strip(text)), lit(""))


def split_tags(text: Column | str, separator: str = ",") -> Column:
    """Split a delimited string into trimmed, lowercase tags, preserving order, duplicates and empty items."""
    return transform(split(lower(text), re.escape(separator)), strip)


def primary_tag(tags: Column | str, default: str = "unknown") -> Column:
    """Return the first tag, or ``default`` if there is none."""
    return coalesce(get(tags, 0), lit(default))
