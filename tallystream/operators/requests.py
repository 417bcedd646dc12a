"""Parsing and validating raw posting requests.

A request body is valid when it is a JSON object with a non-empty string
``accountId`` and an ``amountCents`` that is a JSON integer or a string of
optional sign and digits within 64 bits.  The request log is
at-least-once, so rows repeating a ``request_id`` are one request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.functions import json_long, json_text, only_object, parse_object
from tallystream.operators.envelope import materialize
from tallystream.operators.scan import keyed_previous

REJECT_MALFORMED = "malformed"
REJECT_MISSING_ACCOUNT = "missing_account"
REJECT_BAD_AMOUNT = "bad_amount"


def parse_post_requests(requests: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per request_id: account_id, amount_cents and reject_reason.

    ``reject_reason`` is NULL for a valid request, else the first failing
    check.  ``account_id`` is the id as sent when it is a non-empty string,
    and ``amount_cents`` the amount of a valid request.  ``keep`` names further columns to carry.
    """
    one = requests.dropDuplicates(["request_id"])
    # Stored once each, as later filters would otherwise copy the parse and the checks.
    carried = [F.col(c) for c in dict.fromkeys(["request_id", "received_at", *keep])]
    parsed = materialize(one, *carried, parse_object(F.col("body"), ["accountId", "amountCents"]).alias("_parsed"))
    body = only_object(F.col("_parsed"))
    fields = materialize(
        parsed,
        *carried,
        body.isNotNull().alias("_whole"),
        json_text(body["accountId"]).alias("_account"),
        json_long(body["amountCents"]).alias("_amount"),
    )
    account, amount = F.when(F.col("_account") != F.lit(""), F.col("_account")), F.col("_amount")
    reason = (
        F.when(~F.col("_whole"), F.lit(REJECT_MALFORMED))
        .when(account.isNull(), F.lit(REJECT_MISSING_ACCOUNT))
        .when(amount.isNull(), F.lit(REJECT_BAD_AMOUNT))
    )
    return fields.select(
        "request_id",
        "received_at",
        account.alias("account_id"),
        F.when(reason.isNull(), amount).alias("amount_cents"),
        reason.alias("reject_reason"),
        *keep,
    )


def valid_requests(parsed: DataFrame) -> DataFrame:
    """Valid requests only: request_id, account_id, amount_cents."""
    return parsed.where(F.col("reject_reason").isNull()).select(
        "request_id", "account_id", "amount_cents"
    )


def repeated_postings(requests: DataFrame, within_seconds: int = 60) -> DataFrame:
    """Valid requests with the same body as one received at most ``within_seconds`` earlier.

    A client that retries sends the same text again, and each is posted.  Requests of one
    body are compared hour by hour, so a body that is sent very often is split over tasks.
    """
    valid = parse_post_requests(requests, keep=("body",)).where(F.col("reject_reason").isNull())
    hour = F.floor(F.unix_seconds("received_at") / 3600)
    chained = keyed_previous(valid, ["body"], ["received_at", "request_id"], [hour], ["request_id", "received_at"])
    gap = F.unix_micros("received_at") - F.unix_micros("prev_received_at")
    return chained.where(gap <= within_seconds * 1_000_000).select(
        "request_id", F.col("prev_request_id").alias("previous_request_id"), "account_id", "amount_cents"
    )


def rejected_requests(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reject_reason").isNotNull())


def request_outcomes(parsed: DataFrame) -> DataFrame:
    """Number of requests per validation outcome (``valid`` or the reject reason)."""
    outcome = F.coalesce(F.col("reject_reason"), F.lit("valid"))
    return parsed.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("requests"))
