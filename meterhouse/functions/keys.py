"""Deterministic surrogate keys and sort keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lower, unhex

# The text format of a surrogate key before hashing. Changing either value changes every key.
PART_SEPARATOR = "|"
NULL_PART = "_"


def surrogate_key(*columns: str) -> Column:
    """Return the MD5 hex digest of the columns. Nulls use a placeholder to preserve positions."""
    parts = (f"ifnull(string(`{name}`), '{NULL_PART}')" for name in columns)
    return expr(f"md5(concat_ws('{PART_SEPARATOR}', {', '.join(parts)}))")


def nulls_last_key(*columns: str) -> Column:
    """Build a struct that sorts by the given columns, ascending with nulls last."""
    fields = (f"isnull(`{name}`) AS `{name}_absent`, `{name}`" for name in columns)
    return expr(f"struct({', '.join(fields)})")


def key_to_bytes(key: str) -> Column:
    """Convert a `surrogate_key` to binary, halving its size and preserving its sort order.

    Hex strings do not compress in shuffles.
    """
    return unhex(key)


def key_to_hex(key: str) -> Column:
    """Convert a binary key to lowercase hex. Inverse of `key_to_bytes`."""
    return lower(F.hex(key))
