"""Text expressions shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space between words: tab, line feed, vertical tab, form feed, carriage return, space.
SPACE_RUN = r"[\x20\x09-\x0D]+"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def whole_text(text: Column) -> Column:
    """The text itself, with null as the empty text."""
    return F.coalesce(text.cast("string"), F.lit(""))
