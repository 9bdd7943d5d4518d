"""Stored marts brought up to date after a load, without building them again.

A load mostly adds facts. Stored rows change only where it touches them: the statistics of its
days and channels, the facts of a channel id that now has a further name, and boxes whose
message arrives late. The stored message fact already holds each message's length, words and
type, so statistics are taken from its narrow columns, and no stored text is read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chanmart.operators import dimensions, facts, staging
from chanmart.functions.calendar import is_weekend
from chanmart.plans.warehouse import MARTS, read_marts
from chanmart.session import broadcast_if_small, new_work_dir
from chanmart.sources.files import hadoop_folder

PAIR = ["channel_key", "channel_id"]


def _matching(left: DataFrame, right: DataFrame, columns: list[str], how: str) -> DataFrame:
    """Semi or anti join on ``columns``, NULL equal to NULL; ``right`` is broadcast if a count proves it small."""
    keys = broadcast_if_small(right.select(*[F.col(c).alias(f"_{c}") for c in columns]).distinct())
    condition = F.lit(True)
    for c in columns:
        condition = condition & left[c].eqNullSafe(keys[f"_{c}"])
    return left.join(keys, condition, how)


def _stamped(rows: DataFrame, like: DataFrame) -> DataFrame:
    """``rows`` with the columns of ``like``, updated now if it has such a column."""
    return rows.withColumn("updated_at", F.current_timestamp()).select(like.columns)


def one_per_message(fact: DataFrame, pairs: DataFrame) -> DataFrame:
    """The message fact with one row per staged row: of an id's several names, the least one's."""
    first = pairs.where("channel_id IS NOT NULL").groupBy(F.col("channel_id").alias("_id")).agg(F.min("channel_key").alias("_key"))
    first = broadcast_if_small(first)
    return fact.join(first, fact["channel_id"] == first["_id"], "left").where(F.col("channel_key").eqNullSafe(F.col("_key"))).select(fact.columns)


def _new_facts(marts: dict[str, DataFrame], staged: DataFrame, save) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The facts that staged new rows add and remove, and all (name, id) pairs of channels."""
    fact, stored = marts["fct_messages"], marts["dim_channels"].select(PAIR)
    arrived = staged.where("channel_name IS NOT NULL").select(F.col("channel_name").alias("channel_key"), "channel_id").distinct()
    fresh = save(_matching(arrived, stored, PAIR, "left_anti"), "new_pairs")
    pairs = stored.unionByName(fresh)
    days = staged.where("message_date IS NOT NULL").select(F.col("message_date").alias("date_key")).distinct()
    days = days.select("date_key", is_weekend(F.col("date_key")).alias("is_weekend"))
    added = facts.message_facts(facts.fct_messages(staged, broadcast_if_small(pairs), broadcast_if_small(days)))
    removed = fact.limit(0)
    named = fresh.where("channel_id IS NOT NULL")
    if not named.isEmpty():
        # Stored messages of an id gain a fact for each further name; facts without any name give way to them.
        of_ids = _matching(fact, named, ["channel_id"], "left_semi")
        names = broadcast_if_small(named.select(F.col("channel_key").alias("_name"), F.col("channel_id").alias("_named_id")))
        again = one_per_message(of_ids, stored).join(names, F.col("channel_id") == F.col("_named_id"))
        added = added.unionByName(_stamped(again.withColumn("channel_key", F.col("_name")), fact))
        removed = of_ids.where("channel_key IS NULL")
    return save(added, "facts_added"), save(removed, "facts_removed"), pairs


def _detection_changes(detections: DataFrame, fact: DataFrame, added: DataFrame, removed: DataFrame, save) -> tuple[DataFrame, DataFrame]:
    """Detection facts to add and remove: boxes of changed message facts, and boxes that had no message before."""
    touched = save(_matching(detections.where("message_id IS NOT NULL"), added, ["message_id"], "left_semi"), "boxes")
    known = _matching(fact.select("message_id"), touched, ["message_id"], "left_semi")
    alone = _matching(touched, known, ["message_id"], "left_anti")
    gone = facts.fct_image_detections(alone, fact.limit(0))
    if not removed.isEmpty():
        gone = gone.unionByName(facts.fct_image_detections(_matching(touched, removed, ["message_id"], "left_semi"), removed))
    return facts.fct_image_detections(touched, added), gone


def _days(messages: DataFrame, raw_messages: DataFrame, touched: DataFrame) -> DataFrame:
    """The date dimension's rows of the touched days; senders, which the fact lacks, come from the raw table."""
    rows = _matching(messages, touched, ["date_key"], "left_semi")
    days = dimensions.dim_dates(rows.withColumn("message_date", F.col("date_key")).withColumn("sender_id", F.lit(None).cast("long")))
    posted = raw_messages.where("message_id IS NOT NULL").select(F.to_date("message_date").alias("date_key"), "sender_id")
    senders = _matching(posted, touched, ["date_key"], "left_semi").groupBy("date_key").agg(F.count_distinct("sender_id").alias("active_senders"))
    return days.drop("active_senders").join(senders, "date_key").select(days.columns)


def _without(stored: DataFrame, removed: DataFrame, key: list[str]) -> DataFrame:
    """``stored`` less the rows ``removed``, which ``key`` identifies, or tells apart roughly where rows repeat."""
    rest = _matching(stored, removed, key, "left_anti")
    if "updated_at" in stored.columns:
        return rest
    return rest.unionByName(_matching(stored, removed, key, "left_semi").exceptAll(removed))


#: What identifies a mart's rows. Detection facts may repeat: their photo only narrows the search.
KEYS = {"dim_channels": PAIR, "dim_dates": ["date_key"], "fct_messages": ["message_key"], "fct_image_detections": ["image_filename"]}


def update_marts(spark: SparkSession, raw_messages: DataFrame, arrived: Column, raw_detections: DataFrame, out_root: str) -> DataFrame:
    """Bring the marts that ``build_warehouse`` stored under ``out_root`` up to date with newly loaded raw rows.

    ``arrived`` tells the new rows of ``raw_messages`` (such as ``lake_load.loaded_from``); those
    that the marts already hold are left out, so a repeated run changes nothing. The detections
    must be those of the last build. Afterwards each mart equals, ``updated_at`` aside, a full build.

    All changes are computed and stored before the first mart is touched. A mart is appended to
    unless stored rows of it change; then it is replaced, its other rows copied as they are. If a
    run fails while it publishes the changes, run ``build_warehouse``.

    Returns ``name``, ``row_count``, ``rows_added`` and ``rows_removed`` per mart; a changed row
    counts as one removed and one added.
    """
    marts, work = read_marts(spark, out_root), new_work_dir(spark, "mart-updates")

    def save(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{work}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{work}/{name}")

    fact = marts["fct_messages"]
    staged = save(staging.stage_messages(raw_messages.where(arrived)), "arrived")
    lowest, highest = staged.agg(F.min("message_key"), F.max("message_key")).first()
    # Ids of one load lie together, so the statistics of most files rule them out.
    held = fact.where(F.col("message_key").between(F.lit(lowest), F.lit(highest))).select("message_key")
    staged = save(staged.join(held, "message_key", "left_anti").select(staged.columns), "staged")

    added, removed, pairs = _new_facts(marts, staged, save)
    kept = fact if removed.isEmpty() else _without(fact, removed, KEYS["fct_messages"])
    messages = one_per_message(kept.unionByName(added), pairs)
    channels = staged.select("channel_name", "channel_id").distinct()
    days = staged.where("message_date IS NOT NULL").select(F.col("message_date").alias("date_key")).distinct()
    changes = {
        "dim_channels": (
            dimensions.dim_channels(_matching(messages, channels, ["channel_name", "channel_id"], "left_semi")),
            _matching(marts["dim_channels"], channels.withColumnRenamed("channel_name", "channel_key"), PAIR, "left_semi"),
        ),
        "dim_dates": (_days(messages, raw_messages, days), _matching(marts["dim_dates"], days, ["date_key"], "left_semi")),
        "fct_messages": (added, removed),
        "fct_image_detections": _detection_changes(raw_detections, fact, added, removed, save),
    }

    counts, updated = {}, {}
    for name in MARTS:
        stored = marts[name]
        new, old = (save(rows.drop("updated_at"), f"{name}-{part}") for rows, part in zip(changes[name], ("new", "old")))
        if not old.isEmpty():
            new, old = save(new.exceptAll(old), f"{name}-added"), save(old.exceptAll(new), f"{name}-removed")
        counts[name] = new.count(), old.count()
        if counts[name][1]:
            new = save(_without(stored, old, KEYS[name]).unionByName(_stamped(new, stored)), name)
        updated[name] = _stamped(new, stored) if not counts[name][1] else new

    for name, rows in updated.items():
        if any(counts[name]):
            if name == "fct_messages":
                rows = rows.sortWithinPartitions("channel_name", "message_timestamp")
            rows.write.mode("overwrite" if counts[name][1] else "append").parquet(f"{out_root}/{name}")
    files, path = hadoop_folder(spark, work)
    files.delete(path(work), True)
    result = [(name, table.count(), *counts[name]) for name, table in read_marts(spark, out_root).items()]
    return spark.createDataFrame(result, "name string, row_count bigint, rows_added bigint, rows_removed bigint")
