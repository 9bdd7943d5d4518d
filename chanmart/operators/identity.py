"""Channels recognised across renames and moves to a new id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanmart.session import checkpointed

#: The loader's name for files of any channel: it says nothing about which channel they belong to.
UNKNOWN = "unknown"


def linked_channels(pairs: DataFrame) -> DataFrame:
    """Each distinct (``channel_key``, ``channel_id``) with the ``channel`` it belongs to.

    Pairs belong together if they share a name other than 'unknown' or an id that is not NULL,
    over any number of steps. ``channel`` is the least pair of the channel. Every round takes
    the least label among the pairs of the same name and of the same id, then the label that
    this one's own pair has, so the steps covered grow from round to round.
    """
    pair = F.struct("channel_key", "channel_id")
    labels = checkpointed(pairs.select("channel_key", "channel_id").distinct().select("*", pair.alias("pair"), pair.alias("channel")))
    while True:
        names = labels.where(F.col("channel_key") != UNKNOWN).groupBy("channel_key").agg(F.min("channel").alias("by_name"))
        ids = labels.groupBy("channel_id").agg(F.min("channel").alias("by_id"))
        near = labels.join(names, "channel_key", "left").join(ids, "channel_id", "left")
        near = near.select("channel_key", "channel_id", "pair", "channel", F.least("channel", "by_name", "by_id").alias("least"))
        # A hub's pairs all look up the same row here: adaptive execution broadcasts or splits them.
        far = near.select(F.col("pair").alias("least"), F.col("least").alias("further"))
        found = checkpointed(near.join(far, "least").select("channel_key", "channel_id", "pair", F.col("channel").alias("before"), F.least("least", "further").alias("channel")))
        labels = found.drop("before")
        if found.where("channel <> before").isEmpty():
            return labels.drop("pair")


def unify_channels(channels: DataFrame) -> DataFrame:
    """Per row of the channel dimension, its channel's current name and number of messages under all names and ids.

    The current name is the one used last; undated names rank lowest, ties go to the first name
    in byte order. A channel known as 'unknown' only keeps that name.
    """
    linked = linked_channels(channels).withColumnsRenamed({"channel_key": "_key", "channel_id": "_id"})
    same = channels["channel_key"].eqNullSafe(linked["_key"]) & channels["channel_id"].eqNullSafe(linked["_id"])
    members = channels.join(linked, same).select("channel_key", "channel_id", "channel", "total_messages", "last_message_date")
    # Time before a fixed date, so that the least value is the latest message.
    age = F.lit("2100-01-01").cast("timestamp_ntz") - F.col("last_message_date")
    latest = F.when(F.col("channel_key") != UNKNOWN, F.struct(age.isNull().alias("undated"), age.alias("age"), F.col("channel_key").alias("name")))
    whole = members.groupBy("channel").agg(F.min(latest)["name"].alias("name"), F.sum("total_messages").alias("channel_messages"))
    return members.join(whole, "channel").select(
        "channel_key", "channel_id", F.coalesce("name", F.lit(UNKNOWN)).alias("current_name"), "channel_messages"
    )
