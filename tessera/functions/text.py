"""Text cleaning expressions, all built from native column functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def short_name(name: str | Column) -> Column:
    """Text before the first comma or opening bracket, trimmed of spaces ('Xy, Republic of' -> 'Xy')."""
    return F.trim(F.substring_index(F.substring_index(_col(name), ",", 1), "(", 1))


def leading_code(text: str | Column, pattern: str = r"^[A-Z][0-9]{2}") -> Column:
    """The first match of ``pattern`` (by default a capital letter and two digits at the very start),
    or '' when there is none."""
    return F.regexp_extract(_col(text), pattern, 0)


def strip_leading_code(text: str | Column, pattern: str = r"^[A-Z][0-9]{2}\s*") -> Column:
    """The text with a leading code and the white space after it removed, then trimmed of spaces."""
    return F.trim(F.regexp_replace(_col(text), pattern, ""))


def contains_ci(text: str | Column, word: str) -> Column:
    """Case-insensitive substring test; null stays null."""
    return F.lower(_col(text)).contains(word.lower())


def any_keyword(text: str | Column, words: Sequence[str]) -> Column:
    """True when any of ``words`` occurs in the text, case-sensitive; null text gives null."""
    c = _col(text)
    test = None
    for w in words:
        part = F.instr(c, w) >= 1
        test = part if test is None else (test | part)
    return test


def whole_integer(text: str | Column) -> Column:
    """The text as an int when, after trimming white space, it is an optional sign and decimal digits;
    otherwise null (never an error)."""
    t = F.regexp_replace(_col(text), r"^\s+|\s+$", "")
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))
