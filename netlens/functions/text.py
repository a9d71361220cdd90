"""Text handling for landed command output."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def body_lines(body: Column) -> Column:
    """Split a command body into lines at ``\\n``, dropping a trailing ``\\r``.

    Every piece is kept, blank ones included, so positions match the body.
    A null body gives a null array (which explodes to nothing).
    """
    return F.transform(F.split(body, "\n"), lambda s: F.regexp_replace(s, "\r$", ""))


def is_blank(line: Column) -> Column:
    """True for an empty or white-space-only line."""
    return line.rlike(r"^\s*$")


def non_blank_lines(body: Column) -> Column:
    """The non-blank lines of a body, in order (numbering counts only these)."""
    return F.filter(body_lines(body), lambda s: ~is_blank(s))


def fields(line: Column) -> Column:
    """White-space separated fields, ignoring leading and trailing space."""
    return F.filter(F.split(line, r"\s+"), lambda s: s != "")


def field_at(line: Column, position: int) -> Column:
    """The 1-based field of a line, or null when the line is shorter."""
    return F.try_element_at(fields(line), F.lit(position))


def strip_enclosing_quotes(value: Column) -> Column:
    """Remove one pair of double quotes around a value, if both are there."""
    quoted = (F.length(value) >= 2) & value.startswith('"') & value.endswith('"')
    return F.when(quoted, value.substr(F.lit(2), F.length(value) - 2)).otherwise(value)


def collapse_spaces(value: Column) -> Column:
    """Collapse runs of white space to one space and trim both ends."""
    return F.trim(F.regexp_replace(value, r"\s+", " "))


def regex_escape(value: Column) -> Column:
    """Escape regular-expression metacharacters so a value matches literally."""
    return F.regexp_replace(value, r"([\\^$.|?*+()\[\]{}\-/])", r"\\$1")
