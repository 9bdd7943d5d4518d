"""Rolling numbers of active senders, and words that come into use, from staged messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chanmart.session import broadcast_if_small

#: Sketches of 2**14 registers are within 0.8 % of the true count on average.
SENDER_SKETCH_BITS = 14
ROLLING_DAYS = {"approx_senders_7d": 7, "approx_senders_30d": 30}


def sender_days(staged: DataFrame) -> DataFrame:
    """One summary per posting date (``date_key``): a mergeable sketch of the senders active on it."""
    dated = staged.where(F.col("message_date").isNotNull()).groupBy(F.col("message_date").alias("date_key"))
    return dated.agg(F.hll_sketch_agg("sender_id", F.lit(SENDER_SKETCH_BITS)).alias("senders"))


def rolling_active_senders(days: DataFrame) -> DataFrame:
    """Per date of ``days``, the approximate distinct senders of the 7 and 30 days that end with it.

    ``days`` may hold several summaries of a date, as each load adds its own; a sender in more
    than one of them counts once.
    """
    days = days.groupBy("date_key").agg(F.hll_union_agg("senders").alias("senders"))
    longest = max(ROLLING_DAYS.values())
    # Every summary goes to all windows that its date belongs to; those ending on days without messages are dropped.
    sent = days.select(F.explode(F.sequence(F.lit(0), F.lit(longest - 1))).alias("age"), "date_key", "senders")
    sent = sent.select(F.date_add("date_key", F.col("age")).alias("date_key"), "age", "senders")
    estimates = [F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < n, F.col("senders")))).cast("double").alias(name) for name, n in ROLLING_DAYS.items()]
    return sent.groupBy("date_key").agg(*estimates, F.min("age").alias("newest")).where("newest = 0").drop("newest")


def trending_words(staged: DataFrame, top: int = 20) -> DataFrame:
    """For each month the ``top`` words whose share of messages rose most against the month before.

    Repeated loads of a message count once. Months whose month before has no messages are left out.
    """
    month = F.trunc("message_timestamp", "month")
    texts = staged.where(F.col("message_timestamp").isNotNull() & F.col("message_text").isNotNull()).select(month.alias("month"), "channel_name", "message_id", "message_text")
    totals = texts.select("month", "channel_name", "message_id").distinct().groupBy("month").agg(F.count("*").alias("total"))
    before = totals.select(F.add_months("month", 1).alias("month"), F.col("total").alias("total_before"))
    totals = totals.join(before, "month")

    words = F.array_distinct(F.transform(F.regexp_extract_all("message_text", F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0)), F.lower))
    used = texts.select("month", "channel_name", "message_id", F.explode(words).alias("word")).distinct().groupBy("month", "word").agg(F.count("*").alias("n"))
    # A month's count is also the next month's count before, so one more aggregate replaces a self-join.
    both = F.explode(F.array(F.struct("month", F.col("n").alias("messages"), F.lit(0).alias("earlier")), F.struct(F.add_months("month", 1).alias("month"), F.lit(0).alias("messages"), F.col("n").alias("earlier"))))
    counts = used.select("word", both.alias("use")).groupBy("use.month", "word").agg(F.sum("use.messages").alias("messages"), F.sum("use.earlier").alias("earlier"))

    def times(a, b):
        return F.col(a).cast("decimal(19,0)") * F.col(b).cast("decimal(19,0)")

    risen = counts.join(broadcast_if_small(totals), "month").withColumn("exact", times("messages", "total_before") - times("earlier", "total")).where("exact > 0")
    rank = F.row_number().over(Window.partitionBy("month").orderBy(F.desc("exact"), "word"))
    share = F.col("messages") / F.col("total")
    return risen.withColumn("rank", rank).where(F.col("rank") <= top).select(
        F.date_format("month", "yyyy-MM").alias("year_month"), "rank", "word", "messages", share.alias("share"), (share - F.col("earlier") / F.col("total_before")).alias("rise")
    )
