"""Content-hash surrogate keys.

A key identifies one *version* of a row: the lower-case hex MD5 of the row's
values, each cast to text, NULL written as a fixed token, joined with '-'.
Equal inputs give equal keys in every run and on every partitioning, so a key
can be recomputed anywhere and compared with a stored one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text written in place of a NULL value before hashing; it must match the
# token used by keys already stored in a warehouse.
NULL_TOKEN = "_dbt_utils_surrogate_key_null_"

# Separator between the values of one key.
KEY_SEPARATOR = "-"


def _as_column(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_text(*cols: str | Column) -> Column:
    """The text that is hashed: values cast to string, NULL replaced, joined.

    ``concat_ws`` alone would skip NULLs, so each value is coalesced first.
    Timestamps print as ``yyyy-MM-dd HH:mm:ss`` and decimals keep their scale.
    """
    if not cols:
        raise ValueError("a surrogate key needs at least one column")
    parts = [F.coalesce(_as_column(c).cast("string"), F.lit(NULL_TOKEN)) for c in cols]
    return F.concat_ws(KEY_SEPARATOR, *parts)


def surrogate_key(*cols: str | Column) -> Column:
    """Deterministic, never-NULL MD5 key of an ordered list of columns."""
    return F.md5(key_text(*cols))


def row_fingerprint(*cols: str | Column) -> Column:
    """SHA-256 of a whole row's values, NULL-safe and unambiguous.

    The values are written as text in a JSON object (NULLs kept, text escaped,
    timestamps to the microsecond), so
    rows that differ in any value -- including where one value ends and the
    next begins -- get different fingerprints.  Used to de-duplicate or
    track rows without moving their wide columns through a shuffle.
    """
    packed = F.struct(*[_as_column(c).cast("string").alias(f"v{at}") for at, c in enumerate(cols)])
    return F.sha2(F.to_json(packed, {"ignoreNullFields": "false"}), 256)


def pseudonym(value: str | Column, secret: str) -> Column:
    """A stand-in for an id that only those who know ``secret`` can compute.

    Equal ids get equal pseudonyms, different ones different ones; NULL stays NULL.
    """
    inner = F.sha2(F.concat(F.lit(secret), _as_column(value).cast("string")), 256)
    return F.sha2(F.concat(F.lit(secret), inner), 256)
