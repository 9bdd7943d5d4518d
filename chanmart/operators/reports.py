"""Reports over the marts: activity, keyword search, object counts and per-channel rankings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chanmart.functions.numeric import round_ratio
from chanmart.functions.paths import base_name, photo_channel
from chanmart.functions.text import like_pattern_for_spark


def channel_activity(fact: DataFrame, channel_name: str) -> DataFrame:
    """Messages per calendar date of one channel, oldest first, undated rows last.

    The name matches exactly (case and white space matter). Fanned-out fact rows each count.
    """
    return (
        fact.where(F.col("channel_name") == F.lit(channel_name))
        .groupBy("channel_name", F.to_date("message_timestamp").alias("date"))
        .agg(F.count(F.lit(1)).alias("message_count"))
        .orderBy(F.asc_nulls_last("date"))
    )


def channel_daily_activity(fact: DataFrame) -> DataFrame:
    """Messages per (channel, calendar date) for every channel at once; undated rows form date NULL."""
    return fact.groupBy("channel_name", F.to_date("message_timestamp").alias("date")).agg(
        F.count(F.lit(1)).alias("message_count")
    )


SEARCH_LIMIT = 50


def search_messages(fact: DataFrame, query: str, limit: int = SEARCH_LIMIT) -> DataFrame:
    """Case-insensitive pattern search: the newest ``limit`` fact rows whose text fits '%query%'.

    '%' and '_' in the query are wildcards and a backslash makes the next character literal;
    an empty query matches every non-NULL text. Undated rows sort first; ties are broken on
    the remaining output columns. Spark keeps only a running top ``limit`` per partition.
    """
    pattern = like_pattern_for_spark(query)
    return (
        fact.where(F.ilike(F.col("message_text"), F.lit(pattern), F.lit("\\")))
        .select("message_id", "channel_name", "message_text", "message_timestamp")
        .orderBy(
            F.desc_nulls_first("message_timestamp"),
            F.asc_nulls_last("message_id"),
            F.asc_nulls_last("channel_name"),
            F.asc_nulls_last("message_text"),
        )
        .limit(limit)
    )


def detection_counts(detection_fact: DataFrame) -> DataFrame:
    """Rows of the detection fact per object class, as ``product_name`` and ``mention_count``."""
    return detection_fact.groupBy(F.col("detected_object_class").alias("product_name")).agg(
        F.count(F.lit(1)).alias("mention_count")
    )


def detection_counts_from_sources(detections: DataFrame, fact: DataFrame) -> DataFrame:
    """The counts of ``detection_counts`` without building the detection fact.

    A box joined to k fact rows yields k fact rows, or one when k is 0. Counting boxes per
    (message number, class) and fact rows per message number first, then joining the two
    small aggregates, gives the same totals while neither side shuffles its raw rows and a
    message number shared by many rows never multiplies them.
    """
    boxes = detections.groupBy("message_id", "detected_object_class").agg(
        F.count(F.lit(1)).alias("_boxes")
    )
    per_message = fact.groupBy(F.col("message_id").alias("_fact_message_id")).agg(
        F.count(F.lit(1)).alias("_fact_rows")
    )
    joined = boxes.join(per_message, boxes["message_id"] == per_message["_fact_message_id"], "left")
    return joined.groupBy(F.col("detected_object_class").alias("product_name")).agg(
        F.sum(F.col("_boxes") * F.coalesce(F.col("_fact_rows"), F.lit(1))).cast("long").alias("mention_count")
    )


TOP_PRODUCTS_LIMIT = 10


def top_products(counts: DataFrame, limit: int = TOP_PRODUCTS_LIMIT) -> DataFrame:
    """The ``limit`` most detected classes, by count descending and then name (byte order)."""
    return counts.orderBy(F.desc("mention_count"), F.asc("product_name")).limit(limit)


def top_products_by_channel(scoped_detection_fact: DataFrame, per_channel: int = 5) -> DataFrame:
    """Per channel, the ``per_channel`` most detected classes with a gap-free 1-based rank.

    Orphan boxes form the channel NULL. Counts are aggregated before the ranking window, so
    the window sees one row per (channel, class).
    """
    counts = scoped_detection_fact.groupBy(
        "channel_name", F.col("detected_object_class").alias("product_name")
    ).agg(F.count(F.lit(1)).alias("mention_count"))
    return rank_within(counts, "channel_name", per_channel)


def top_products_by_channel_from_sources(
    detections: DataFrame, staged: DataFrame, per_channel: int = 5
) -> DataFrame:
    """``top_products_by_channel`` over the channel-scoped detection fact, without building it.

    Boxes are counted per (message number, photo channel, class) and staged rows per
    (message number, channel), then the two aggregates are joined on the lower-cased channel,
    so no raw row is shuffled twice and repeated rows are multiplied, not copied.
    """
    boxes = detections.groupBy(
        "message_id",
        F.lower(photo_channel(F.col("image_filename"))).alias("_photo_channel"),
        "detected_object_class",
    ).agg(F.count(F.lit(1)).alias("_boxes"))
    messages = staged.groupBy(
        F.col("message_id").alias("_staged_message_id"),
        F.lower(F.col("channel_name")).alias("_staged_channel"),
        "channel_name",
    ).agg(F.count(F.lit(1)).alias("_rows"))
    condition = (boxes["message_id"] == messages["_staged_message_id"]) & (
        boxes["_photo_channel"] == messages["_staged_channel"]
    )
    counts = (
        boxes.join(messages, condition, "left")
        .groupBy("channel_name", F.col("detected_object_class").alias("product_name"))
        .agg(F.sum(F.col("_boxes") * F.coalesce(F.col("_rows"), F.lit(1))).cast("long").alias("mention_count"))
    )
    return rank_within(counts, "channel_name", per_channel)


def rank_within(counts: DataFrame, group: str, keep: int) -> DataFrame:
    """Keep the ``keep`` highest counts per group, ranked 1.. by count, then name ascending."""
    order = Window.partitionBy(group).orderBy(F.desc("mention_count"), F.asc("product_name"))
    return (
        counts.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= keep)
        .select(group, "product_name", "mention_count", F.col("rank").cast("int").alias("rank"))
    )


def topic_share_by_channel(fact: DataFrame) -> DataFrame:
    """Per channel key (NULL included), fact rows and rows carrying each topic flag."""
    return fact.groupBy("channel_key").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("contains_medical_content")).alias("medical_messages"),
        F.count_if(F.col("contains_purchase_intent")).alias("purchase_messages"),
        F.count_if(F.col("contains_delivery_content")).alias("delivery_messages"),
    )


LATEST_PER_CHANNEL = 100


def latest_per_channel(raw: DataFrame, tracked: DataFrame, n: int = LATEST_PER_CHANNEL) -> DataFrame:
    """The newest ``n`` distinct message numbers of each active tracked channel.

    A raw row belongs to a channel when its name equals the username without its leading
    '@'. Per (channel, message number) only the copy with the greatest ``id`` counts.
    Messages are ranked by a dense rank, which Spark limits per partition before the shuffle,
    so only the top ``n`` numbers of each channel (with their reloaded copies) leave the map
    side; the copies are then collapsed on that small remainder.
    """
    active = tracked.where(F.col("active")).select(
        "channel_username", F.regexp_replace("channel_username", "^@", "").alias("_channel")
    )
    rows = raw.where(F.col("message_id").isNotNull()).select(
        "id", "channel_name", "message_id", "message_text", "message_date", "has_media"
    )
    joined = rows.join(active, rows["channel_name"] == active["_channel"], "inner")
    by_number = Window.partitionBy("channel_username").orderBy(F.desc("message_id"))
    top = joined.withColumn("rank", F.dense_rank().over(by_number)).where(F.col("rank") <= n)
    latest_copy = Window.partitionBy("channel_username", "message_id").orderBy(F.desc("id"))
    return (
        top.withColumn("_copy", F.row_number().over(latest_copy))
        .where(F.col("_copy") == 1)
        .select(
            "channel_username",
            "message_id",
            "message_text",
            "message_date",
            "has_media",
            F.col("rank").cast("int").alias("rank"),
        )
    )


PHOTO_DIR = "data/raw/photos"


def media_paths(staged: DataFrame, photo_dir: str = PHOTO_DIR) -> DataFrame:
    """Path of each photo message's downloaded file, ``<dir>/@<channel>_<id>.jpg``; NULL otherwise."""
    is_photo = F.coalesce(F.col("has_media"), F.lit(False)) & (F.col("media_type") == "photo")
    path = F.concat(
        F.lit(photo_dir + "/@"), F.col("channel_name"), F.lit("_"), F.col("message_id").cast("string"), F.lit(".jpg")
    )
    return staged.select("message_key", F.when(is_photo, path).alias("media_path"))


def duplicate_raw_loads(raw: DataFrame) -> DataFrame:
    """Messages loaded more than once: groups of equal (channel, raw text) with several rows.

    Rows are grouped on a SHA-256 digest of ``raw_data`` rather than the text itself, so the
    shuffle carries 32 bytes per row instead of the whole JSON payload.
    """
    digest = F.unhex(F.sha2(F.col("raw_data"), 256))
    return (
        raw.groupBy("channel_name", digest.alias("_digest"))
        .agg(
            F.max("message_id").alias("message_id"),
            F.count(F.lit(1)).alias("copies"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .where(F.col("copies") > 1)
        .select("channel_name", "message_id", "copies", "first_id", "last_id", "first_loaded_at", "last_loaded_at")
    )


def channel_engagement_rollup(staged: DataFrame) -> DataFrame:
    """Views, forwards and replies per channel and month, with the share of messages that carry media.

    ``staged`` must keep the raw counters. Missing counters count as 0; undated messages form a
    month of their own, NULL. ``media_percentage`` is a fraction from 0 to 1.
    """
    totals = [F.sum(F.coalesce(F.col(c).cast("long"), F.lit(0))).alias(f"total_{c}") for c in ("views", "forwards", "replies")]
    return (
        staged.groupBy("channel_name", F.date_format("message_timestamp", "yyyy-MM").alias("year_month"))
        .agg(F.count(F.lit(1)).alias("total_messages"), *totals, F.count_if(F.col("has_media")).alias("_media"))
        .withColumn("media_percentage", round_ratio(F.col("_media"), F.col("total_messages")))
        .drop("_media")
    )


def stale_channels(raw: DataFrame, tracked: DataFrame, as_of: str, days: int = 3) -> DataFrame:
    """Active tracked channels without a message in the ``days`` before ``as_of``, a zone-less timestamp.

    The time of posting counts, so reloading old messages does not hide a broken collector. A
    channel without any dated message is stale too, with NULL in both other columns.
    ``age_days`` counts whole periods of 24 hours.
    """
    now = F.lit(as_of).cast("timestamp_ntz")
    # One row per channel name leaves the scan's side before anything is joined.
    newest = raw.groupBy("channel_name").agg(F.max("message_date").cast("timestamp_ntz").alias("last_message_date"))
    active = tracked.where("active").select("channel_username", F.regexp_replace("channel_username", "^@", "").alias("channel_name"))
    age = F.timestamp_diff("DAY", F.col("last_message_date"), now)
    fresh = F.col("last_message_date") >= now - F.make_dt_interval(F.lit(days))
    return (
        active.join(newest, "channel_name", "left")
        .where(~F.coalesce(fresh, F.lit(False)))
        .select("channel_username", "last_message_date", age.cast("int").alias("age_days"))
    )


def collection_audit(exports: DataFrame, raw: DataFrame, photos: DataFrame) -> DataFrame:
    """What became of every exported message: whether the raw table has it and its photo was downloaded.

    One row per channel (lower case, without a leading '@') and message number. ``photo_status``
    is 'none' if no export row names a photo, 'present' if a named photo exists and is not
    empty, else 'missing'. ``export_rows`` counts the message's export rows.
    """
    name = F.when(F.col("media_path") != "", base_name(F.col("media_path")))
    rows = exports.select(F.lower(F.regexp_replace("channel_username", "^@", "")).alias("channel_name"), "message_id", name.alias("_photo"))
    stored = photos.where(F.length("content") > 0).select(base_name(F.col("file_path")).alias("_photo"), F.lit(True).alias("_stored")).distinct()
    # Exports are aggregated per photo name first, so a photo named often meets the join once.
    named = rows.groupBy("channel_name", "message_id", "_photo").agg(F.count(F.lit(1)).alias("_rows")).join(stored, "_photo", "left")
    seen = named.groupBy("channel_name", "message_id").agg(
        F.sum("_rows").alias("export_rows"), F.count("_photo").alias("_named"), F.count("_stored").alias("_found")
    )
    loaded = raw.select(F.lower("channel_name").alias("_channel"), F.col("message_id").alias("_number")).distinct()
    same = F.col("channel_name").eqNullSafe(F.col("_channel")) & F.col("message_id").eqNullSafe(F.col("_number"))
    status = F.when(F.col("_named") == 0, "none").when(F.col("_found") > 0, "present").otherwise("missing")
    return seen.join(loaded.withColumn("_in_raw", F.lit(True)), same, "left").select(
        "channel_name", "message_id", "export_rows", F.coalesce("_in_raw", F.lit(False)).alias("in_raw"), status.alias("photo_status")
    )


def published_reports(fact: DataFrame, detection_fact: DataFrame, query: str, limit: int = TOP_PRODUCTS_LIMIT) -> DataFrame:
    """Top products, daily activity of every channel and a message search in one table; ``report`` names each row's report."""
    products = top_products(detection_counts(detection_fact), limit).withColumnRenamed("mention_count", "total")
    activity = channel_daily_activity(fact.where("channel_name IS NOT NULL")).withColumnRenamed("message_count", "total")
    parts = {"top_products": products, "channel_activity": activity, "search_messages": search_messages(fact, query)}
    united = None
    for name, rows in parts.items():
        part = rows.withColumn("report", F.lit(name))
        united = part if united is None else united.unionByName(part, allowMissingColumns=True)
    return united.select("report", "product_name", "channel_name", "date", "message_id", "message_text", "message_timestamp", "total")
