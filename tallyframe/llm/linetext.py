"""Column expressions on the lines of texts."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
SPACE_RUN = r"[ \t-\r]+"


def lines(text: Column) -> Column:
    """The text's lines, split at line feeds; null is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def trimmed(line: Column) -> Column:
    return F.btrim(line, F.lit(SPACES))


def line_key(line: Column) -> Column:
    """A line without white space at its ends and with A-Z in lower case."""
    return F.translate(trimmed(line), string.ascii_uppercase, string.ascii_lowercase)
