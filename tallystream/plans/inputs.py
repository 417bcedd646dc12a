"""Shared inputs of the jobs: tables read from a tables directory, decoded once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallystream.operators.envelope import decode_records, deliveries, landed_once
from tallystream.sources.tables import read_table


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def decoded_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed change record, decoded (copies not yet removed)."""
    return decode_records(table(spark, tables_dir, "change_records"))


def change_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert deliveries a projection consumer applies, each landed record once."""
    return landed_once(deliveries(decoded_records(spark, tables_dir)))


def raw_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert deliveries with identical landed copies left in.

    For jobs whose result is a state (per tx_id or per account), copies of one
    record change nothing, so the shuffle that removes them is skipped.
    """
    return deliveries(decoded_records(spark, tables_dir))
