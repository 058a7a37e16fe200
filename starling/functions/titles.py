"""Release-year extraction from catalogue titles written as ``Name (YYYY)``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole title: one or more characters, one white-space character, then "(YYYY)"
# at the very end. Greedy, so only the last parenthesised year counts.
# (?s) lets the name span any character; \z anchors at the true end of text.
TITLE_YEAR_PATTERN = r"(?s)^(.+)\s\(([0-9]{4})\)\z"


def title_has_year(title: Column) -> Column:
    return title.rlike(TITLE_YEAR_PATTERN)


def release_year(title: Column) -> Column:
    """The trailing four-digit year as an int, NULL when the title does not match."""
    return F.when(title_has_year(title), F.regexp_extract(title, TITLE_YEAR_PATTERN, 2).cast("int"))


def clean_title(title: Column) -> Column:
    """The title without its trailing `` (YYYY)``; unchanged when it does not match."""
    return F.when(title_has_year(title), F.regexp_extract(title, TITLE_YEAR_PATTERN, 1)).otherwise(title)
