"""Column expressions: strict JSON readers, collation keys, ids and clocks."""

from tallystream.functions.json_fields import (
    as_object,
    iso_timestamp,
    json_long,
    json_text,
    json_type,
    only_object,
    parse_object,
)
from tallystream.functions.keys import (
    STORE_COLLATION,
    checked_long,
    commit_time,
    millis,
    non_empty,
    store_key,
    tx_id_for_request,
    utc_date,
)

__all__ = [
    "STORE_COLLATION",
    "as_object",
    "checked_long",
    "commit_time",
    "iso_timestamp",
    "json_long",
    "json_text",
    "json_type",
    "millis",
    "non_empty",
    "only_object",
    "parse_object",
    "store_key",
    "tx_id_for_request",
    "utc_date",
]
