"""Path and name expressions over manifest columns, and glob matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def folder(path: Column) -> Column:
    """Everything before the last '/', or '' for a file in the root."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def file_name(path: Column) -> Column:
    """The part after the last '/'."""
    return F.substring_index(path, "/", -1)


def name_prefix(name: Column, width: int = 4) -> Column:
    """The first ``width`` characters of a file name (fewer if it is shorter)."""
    return F.substring(name, 1, width)


def extension(name: Column) -> Column:
    """Text after the last '.', lower-cased; '' when the name has no '.'."""
    return F.when(F.instr(name, ".") > 0, F.lower(F.substring_index(name, ".", -1))).otherwise(F.lit(""))


def ends_with_any_case(name: Column, suffix: str) -> Column:
    return F.lower(name).endswith(suffix.lower())


def glob_regex(pattern: Column) -> Column:
    """Java regex for a drop-area glob.

    '*' stands for any run of characters other than '/'; everything else is
    literal and case-sensitive.  A pattern without a leading '/' names files
    directly in the root folder.
    """
    rooted = F.when(pattern.startswith("/"), pattern).otherwise(F.concat(F.lit("/"), pattern))
    parts = F.transform(F.split(rooted, r"\*", -1), lambda p: F.concat(F.lit(r"\Q"), p, F.lit(r"\E")))
    return F.concat(F.lit("^"), F.array_join(parts, "[^/]*"), F.lit("$"))


def glob_to_regex(pattern: str) -> str:
    """The same translation as :func:`glob_regex`, for a literal pattern."""
    import re

    if not pattern.startswith("/"):
        pattern = "/" + pattern
    return "^" + "[^/]*".join(re.escape(p) for p in pattern.split("*")) + "$"


def matches_glob(path: Column, pattern: str) -> Column:
    return path.rlike(glob_to_regex(pattern))


def literal_prefix(pattern: str) -> str:
    """Characters of a glob before its first '*', usable as a pushed-down filter."""
    if not pattern.startswith("/"):
        pattern = "/" + pattern
    return pattern.split("*", 1)[0]
