"""Who operated an aircraft at the time of a message."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlake.functions.tail_numbers import tail_to_icao
from flightlake.operators.quality import generated_utc


def roster_periods(roster: DataFrame) -> DataFrame:
    """Every roster entry with its aircraft's address and the period in which it is valid.

    The address is the one that the tail number implies, or else the recorded one.
    An entry ends when the next one of its address begins; the latest has no end.
    """
    address = F.upper(F.coalesce(tail_to_icao(F.col("tail_number")), F.col("icao_hex")))
    entries = roster.select(address.alias("address"), F.col("updated_at").alias("valid_from"), "operator", "roster_id").where("address != ''")
    newest = entries.groupBy("address", "valid_from").agg(F.max(F.struct("roster_id", "operator")).alias("entry"))
    following = F.lead("valid_from").over(Window.partitionBy("address").orderBy("valid_from"))
    return newest.select("address", "valid_from", following.alias("valid_to"), "entry.operator", "entry.roster_id")


def operator_at_time(squitters: DataFrame, periods: DataFrame) -> DataFrame:
    """Every message with the operator that was valid when it was sent, not when it arrived.

    An aircraft has few roster entries, and at most one fits. A message without one
    stays, with NULLs.
    """
    messages = squitters.select("hex_ident", "parsed_time", generated_utc().alias("sent_at"))
    is_valid = (F.col("sent_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("sent_at") < F.col("valid_to")))
    return messages.join(periods, (F.upper("hex_ident") == F.col("address")) & is_valid, "left").select(
        "hex_ident", "parsed_time", "sent_at", "operator", "roster_id"
    )
