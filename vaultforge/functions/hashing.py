"""Hash keys and change fingerprints, evaluated inside the JVM.

* ``hash_key``: lower-case hex MD5 of the business key text after removing
  leading and trailing spaces (U+0020 only) and upper-casing, so keys that
  differ only in case or surrounding spaces share a hash.
* ``link_hash_key``: MD5 of the member hash keys joined with ``||``.
* ``hash_diff``: MD5 of the tracked attributes as text joined with ``|``;
  NULL becomes empty text and nothing is trimmed or case folded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Separator between attributes in a change fingerprint.
ATTR_SEP = "|"
# Separator between member hash keys in a link hash.
LINK_SEP = "||"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_text(c: str | Column) -> Column:
    """Business key as text: integers as plain decimal digits, text unchanged."""
    return _col(c).cast("string")


def hash_key(c: str | Column) -> Column:
    return F.md5(F.upper(F.trim(key_text(c))))


def link_hash_key(*hash_keys: str | Column) -> Column:
    return F.md5(F.concat_ws(LINK_SEP, *[_col(h) for h in hash_keys]))


def _is_hash(column: str) -> bool:
    return column in ("hk", "hash_diff") or column.endswith("_hk")


def packed(df: DataFrame) -> DataFrame:
    """``df`` with its hash columns as 16 bytes instead of 32 hexadecimal digits, which a shuffle can't compress."""
    return df.select(*[F.unhex(c).alias(c) if _is_hash(c) else F.col(c) for c in df.columns])


def unpacked(df: DataFrame) -> DataFrame:
    """The rows behind :func:`packed`."""
    return df.select(*[F.lower(F.hex(c)).alias(c) if _is_hash(c) else F.col(c) for c in df.columns])


def hash_diff(*attributes: str | Column) -> Column:
    # Decimals keep their declared scale (299.00), booleans print true/false
    # and dates yyyy-MM-dd when cast to text.
    parts = [F.coalesce(_col(a).cast("string"), F.lit("")) for a in attributes]
    return F.md5(F.concat_ws(ATTR_SEP, *parts))
