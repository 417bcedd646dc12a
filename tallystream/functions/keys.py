"""Key, id and clock expressions shared by the ledger jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The account store compares ids ignoring letter case, accents and trailing
# spaces.  Spark's ICU collation with these three modifiers gives the same
# equality for joins, grouping and windows.
STORE_COLLATION = "UNICODE_CI_AI_RTRIM"


def store_key(col: Column | str) -> Column:
    """An id as the store's collation compares it (for joins and grouping)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.collate(c, STORE_COLLATION)


def millis(ts: Column) -> Column:
    """Truncate a timestamp to whole milliseconds, as the store keeps them."""
    return F.date_trunc("millisecond", ts)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(F.to_utc_timestamp(c, F.current_timezone()))


LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1


def checked_long(value: Column, what: str) -> Column:
    """A decimal cast to BIGINT, failing the job if it does not fit in 64 bits.

    Independent of the session's ANSI setting, so a balance never wraps.
    """
    outside = (value > F.lit(LONG_MAX)) | (value < F.lit(LONG_MIN))
    return F.when(outside, F.raise_error(F.lit(f"{what} exceeds 64 bits"))).otherwise(value.cast("long"))


def commit_time(at=None) -> Column:
    """The commit timestamp of a write: a caller-given instant, else now, in ms."""
    if at is None:
        return millis(F.current_timestamp())
    return millis(F.lit(at).cast("timestamp"))


def tx_id_for_request(request_id: Column) -> Column:
    """A UUID-shaped transaction id derived only from the request id.

    A rerun of the same requests gives the same ids, and distinct request
    ids give distinct ids (SHA-256 truncated to 128 bits).
    """
    h = F.sha2(F.concat(F.lit("post-request:"), request_id.cast("string")), 256)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def non_empty(col: Column) -> Column:
    return col.isNotNull() & (col != F.lit(""))
