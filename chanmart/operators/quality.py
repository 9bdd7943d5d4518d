"""Data tests: each returns the violating rows, so an empty result is a pass.

A rule whose predicate is NULL is not broken. ``quality_report`` runs the whole suite and
counts every check's failures.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chanmart.functions import text
from chanmart.session import broadcast_if_small


def check_unique(df: DataFrame, column: str, name: str | None = None) -> DataFrame:
    """Non-NULL values of ``column`` seen more than once, with ``n`` = their rows."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias(name or column))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def check_not_null(df: DataFrame, column: str, project: list[str]) -> DataFrame:
    """Rows whose ``column`` is NULL, projected to ``project``; repeated rows stay."""
    return df.where(F.col(column).isNull()).select(*project)


def check_relationship(child: DataFrame, column: str, parent: DataFrame, field: str, project: list[str]) -> DataFrame:
    """Child rows with a non-NULL key that no parent row holds (exact equality).

    The parent is a dimension; its distinct keys are broadcast when a count proves them
    small, so the child rows are filtered where they are read, without a shuffle.
    """
    keys = broadcast_if_small(
        parent.select(F.col(field).alias("_parent_key")).where(F.col("_parent_key").isNotNull()).distinct()
    )
    return (
        child.where(F.col(column).isNotNull())
        .join(keys, F.col(column) == F.col("_parent_key"), "left_anti")
        .select(*project)
    )


def _any_broken(rules: list[Column]) -> Column:
    """OR of the rules, each NULL rule counting as not broken."""
    broken = None
    for rule in rules:
        term = F.coalesce(rule, F.lit(False))
        broken = term if broken is None else (broken | term)
    return broken


def content_broken() -> Column:
    """True on a fact row (carrying ``has_text``) whose text, length, words, type, media or buckets disagree."""
    body = F.col("message_text")
    length = F.col("message_length")
    words = F.col("word_count")
    rules = [
        F.col("has_text") & (body.isNull() | (body == "")),
        ~F.col("has_text") & (body != ""),
        body.isNotNull() & (length != F.length(body)),
        words < 0,
        (F.col("message_type") == "text") & ~F.col("has_text"),
        (F.col("message_type") == "media") & ~F.col("has_media"),
        F.col("has_media") & F.col("media_type").isNull(),
        F.col("message_length_category") != text.length_category(length),
        F.col("message_detail_level") != F.when(words.isNotNull(), text.detail_level(words)),
    ]
    return _any_broken(rules)


def check_message_content(fact_with_details: DataFrame) -> DataFrame:
    """Fact rows on which text, ``has_text``, length, words, type, media and buckets disagree.

    Takes fact rows carrying ``has_text`` (see ``message_details``); ``has_text`` is computed
    here from the text when the column is absent.
    """
    df = fact_with_details
    if "has_text" not in df.columns:
        df = df.withColumn("has_text", text.has_text(F.col("message_text")))
    return df.where(content_broken()).select(
        "message_key",
        "message_text",
        "has_text",
        "message_length",
        "word_count",
        "message_type",
        "has_media",
        "media_type",
    )


def engagement_broken() -> Column:
    """True on a fact row whose engagement values do not add up or exceed its views."""
    v = F.col("views_count")
    f = F.col("forwards_count")
    r = F.col("replies_count")
    rules = [
        F.col("total_engagement") != v + f + r,
        v < 0,
        f < 0,
        r < 0,
        (v > 0) & (f > v),
        (v > 0) & (r > v),
        (v > 0) & (F.col("forward_rate_percent") > 100),
        (v > 0) & (F.col("reply_rate_percent") > 100),
    ]
    return _any_broken(rules)


def check_message_engagement(fact_with_engagement: DataFrame) -> DataFrame:
    """Fact rows whose engagement values do not add up or exceed their views."""
    return fact_with_engagement.where(engagement_broken()).select(
        "message_key",
        "views_count",
        "forwards_count",
        "replies_count",
        "total_engagement",
        "forward_rate_percent",
        "reply_rate_percent",
    )


def key_checks(raw: DataFrame, channels: DataFrame, dates: DataFrame, fact: Callable[[], DataFrame]) -> dict[str, Callable[[], DataFrame]]:
    """The declared key tests over the raw table, both dimensions and the message fact.

    ``fact`` is called only by the tests that read the fact, so the others never build it.
    """
    return {
        "check_raw_id_unique": lambda: check_unique(raw, "id"),
        "check_raw_id_not_null": lambda: check_not_null(raw, "id", ["id", "message_id", "channel_name", "loaded_at"]),
        "check_channel_key_unique": lambda: check_unique(channels, "channel_key"),
        "check_channel_key_not_null": lambda: check_not_null(
            channels, "channel_key", ["channel_key", "channel_id", "total_messages"]
        ),
        "check_date_key_unique": lambda: check_unique(dates, "date_key"),
        "check_date_key_not_null": lambda: check_not_null(dates, "date_key", ["date_key", "total_messages"]),
        "check_message_key_unique": lambda: check_unique(fact(), "message_key"),
        "check_message_key_not_null": lambda: check_not_null(
            fact(), "message_key", ["message_key", "channel_key", "message_id"]
        ),
        "check_fct_channel_key_not_null": lambda: check_not_null(
            fact(), "channel_key", ["message_key", "channel_name", "channel_id"]
        ),
        "check_fct_channel_relationship": lambda: check_relationship(
            fact(), "channel_key", channels, "channel_key", ["message_key", "channel_key"]
        ),
        "check_fct_date_key_not_null": lambda: check_not_null(
            fact(), "date_key", ["message_key", "channel_key", "message_timestamp"]
        ),
        "check_fct_date_relationship": lambda: check_relationship(
            fact(), "date_key", dates, "date_key", ["message_key", "date_key"]
        ),
    }


def quality_report(checks: dict[str, Callable[[], DataFrame]]) -> DataFrame:
    """One row per check: its name, the number of rows it returns and whether that is 0.

    All checks become branches of one plan, so a failing check never stops the others and
    Spark can reuse scans and exchanges the branches share.
    """
    parts = [
        build().agg(F.count(F.lit(1)).alias("failures")).select(F.lit(name).alias("check_name"), "failures")
        for name, build in checks.items()
    ]
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report.select("check_name", "failures", (F.col("failures") == 0).alias("passed"))


def failure_counts(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Rows of ``df`` breaking each rule, counted in one pass: one row per rule name.

    Checks that read the same table this way scan it once instead of once per check.
    """
    counts = df.agg(*[F.count_if(F.coalesce(rule, F.lit(False))).alias(name) for name, rule in rules.items()])
    return counts.unpivot([], list(rules), "check_name", "failures")
