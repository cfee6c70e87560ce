"""Built-in column expressions for texts and keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are separated by ASCII white space.
WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITE_SPACE_PATTERN = r"[\x20\x09-\x0D]+"


def words(text: Column | str) -> Column:
    """The words of a text; none for null."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def row_bytes(text: Column | str) -> Column:
    """The size of a row with this text. Even an empty one has some, so their groups stay small."""
    return F.zeroifnull(F.octet_length(text)).cast("bigint") + 32


def digest(*columns: Column | str) -> Column:
    """Sixteen bytes that stand in for the values of ``columns`` as a key."""
    values = [part for column in columns for part in (F.isnull(column), column)]
    halves = (
        F.lpad(F.hex(F.xxhash64(F.lit(seed), *values)), 16, "0") for seed in (1, 2)
    )
    return F.unhex(F.concat(*halves))


def uniform(*columns: Column | str) -> Column:
    """A number in [0, 1) that looks random and depends only on the values of ``columns``."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / 2.0**53
