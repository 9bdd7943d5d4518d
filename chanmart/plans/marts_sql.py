"""The marts, reports and data tests written as plain SQL (DuckDB dialect).

An independent statement of what ``chanmart.plans.marts`` computes, over the raw tables
registered as views under their own names. The tests run both and compare the results.
Audit times are left out, since they are build times.
"""

STAGED = """
stg AS (
  SELECT id AS message_key, message_id, channel_name, channel_id, sender_id, sender_username,
         message_text, message_date AS message_timestamp, CAST(message_date AS DATE) AS message_date,
         CAST(year(message_date) AS INTEGER) AS message_year,
         CAST(month(message_date) AS INTEGER) AS message_month,
         CAST(day(message_date) AS INTEGER) AS message_day,
         CAST(hour(message_date) AS INTEGER) AS message_hour,
         CAST(dayofweek(message_date) AS INTEGER) AS message_day_of_week,
         has_media, media_type,
         CAST(coalesce(length(message_text), 0) AS INTEGER) AS message_length,
         CAST(CASE WHEN message_text IS NULL THEN 0
                   WHEN message_text <> '' THEN len(string_split(message_text, ' ')) END AS INTEGER) AS word_count,
         CASE WHEN has_media AND media_type IS NOT NULL THEN 'media'
              WHEN message_text IS NOT NULL AND message_text <> '' THEN 'text'
              ELSE 'other' END AS message_type,
         loaded_at, views, forwards, replies
  FROM raw_messages WHERE message_id IS NOT NULL)"""

STAGED_COLUMNS = """message_key, message_id, channel_name, channel_id, sender_id, sender_username,
  message_text, message_timestamp, message_date, message_year, message_month, message_day,
  message_hour, message_day_of_week, has_media, media_type, message_length, word_count,
  message_type, loaded_at"""

DIM_CHANNELS = """
dimc AS (
  SELECT channel_name AS channel_key, channel_id, count(*) AS total_messages,
         min(message_timestamp) AS first_message_date, max(message_timestamp) AS last_message_date,
         avg(message_length) AS avg_message_length, avg(word_count) AS avg_word_count,
         count(*) FILTER (WHERE has_media) AS media_messages_count,
         CAST(((200 * count(*) FILTER (WHERE has_media) + count(*)) // (2 * count(*))) AS DOUBLE) / 100 AS media_percentage,
         CAST(((200 * sum(message_length) + count(*)) // (2 * count(*))) AS DOUBLE) / 100 AS avg_message_length_rounded,
         CASE WHEN count(word_count) > 0 THEN
           CAST(((200 * sum(word_count) + count(word_count)) // (2 * count(word_count))) AS DOUBLE) / 100 END
           AS avg_word_count_rounded
  FROM stg WHERE channel_name IS NOT NULL GROUP BY channel_name, channel_id)"""

DAILY = """
daily AS (
  SELECT message_date AS date_key, count(*) AS total_messages,
         count(DISTINCT channel_id) AS active_channels, count(DISTINCT sender_id) AS active_senders,
         avg(message_length) AS avg_message_length, avg(word_count) AS avg_word_count,
         count(*) FILTER (WHERE has_media) AS media_messages
  FROM stg WHERE message_date IS NOT NULL GROUP BY message_date)"""

DIM_DATES = """
dimd AS (
  SELECT date_key,
         CAST(year(date_key) AS INTEGER) AS year, CAST(month(date_key) AS INTEGER) AS month,
         CAST(day(date_key) AS INTEGER) AS day, CAST(dayofweek(date_key) AS INTEGER) AS day_of_week,
         CAST(dayofyear(date_key) AS INTEGER) AS day_of_year, CAST(weekofyear(date_key) AS INTEGER) AS week_of_year,
         CAST(quarter(date_key) AS INTEGER) AS quarter,
         rpad(monthname(date_key), 9, ' ') AS month_name, strftime(date_key, '%b') AS month_name_short,
         rpad(dayname(date_key), 9, ' ') AS day_name, strftime(date_key, '%a') AS day_name_short,
         'Q' || CAST(quarter(date_key) AS VARCHAR) AS quarter_name, strftime(date_key, '%Y-%m') AS year_month,
         CAST(year(date_key) + CASE WHEN month(date_key) >= 4 THEN 1 ELSE 0 END AS INTEGER) AS fiscal_year,
         dayofweek(date_key) IN (0, 6) AS is_weekend,
         date_key = last_day(date_key) AS is_month_end,
         date_key = CAST(date_trunc('quarter', date_key) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS is_quarter_end,
         month(date_key) = 12 AND day(date_key) = 31 AS is_year_end,
         CAST(coalesce(total_messages, 0) AS BIGINT) AS total_messages,
         CAST(coalesce(active_channels, 0) AS BIGINT) AS active_channels,
         CAST(coalesce(active_senders, 0) AS BIGINT) AS active_senders,
         coalesce(avg_message_length, 0) AS avg_message_length,
         coalesce(avg_word_count, 0) AS avg_word_count,
         CAST(coalesce(media_messages, 0) AS BIGINT) AS media_messages
  FROM daily)"""


def _fact_cte(channel_condition: str) -> str:
    return f"""
fct AS (
  SELECT s.message_key, c.channel_key, d.date_key, s.message_id, s.channel_name, s.channel_id,
         s.message_text, s.message_length, s.word_count, s.message_type, s.message_timestamp,
         s.message_hour, d.is_weekend, s.has_media, s.media_type,
         CASE WHEN s.message_length > 100 THEN 'long' WHEN s.message_length > 50 THEN 'medium'
              WHEN s.message_length > 0 THEN 'short' ELSE 'empty' END AS message_length_category,
         CASE WHEN s.word_count > 20 THEN 'detailed' WHEN s.word_count > 10 THEN 'moderate'
              WHEN s.word_count > 0 THEN 'brief' ELSE 'empty' END AS message_detail_level,
         coalesce(contains(lower(s.message_text), 'medic') OR contains(lower(s.message_text), 'drug')
                  OR contains(lower(s.message_text), 'pharma'), false) AS contains_medical_content,
         coalesce(contains(lower(s.message_text), 'order') OR contains(lower(s.message_text), 'buy')
                  OR contains(lower(s.message_text), 'purchase'), false) AS contains_purchase_intent,
         coalesce(contains(lower(s.message_text), 'delivery') OR contains(lower(s.message_text), 'ship')
                  OR contains(lower(s.message_text), 'deliver'), false) AS contains_delivery_content,
         s.loaded_at, s.sender_id, s.sender_username,
         coalesce(s.message_text <> '', false) AS has_text,
         CAST(coalesce(s.views, 0) AS BIGINT) AS views_count,
         CAST(coalesce(s.forwards, 0) AS BIGINT) AS forwards_count,
         CAST(coalesce(s.replies, 0) AS BIGINT) AS replies_count
  FROM stg s
  LEFT JOIN dimc c ON {channel_condition}
  LEFT JOIN dimd d ON s.message_date = d.date_key)"""


FACT = _fact_cte("s.channel_id = c.channel_id")
FACT_SCOPED = _fact_cte("s.channel_name = c.channel_key AND s.channel_id IS NOT DISTINCT FROM c.channel_id")

FACT_COLUMNS = """message_key, channel_key, date_key, message_id, channel_name, channel_id,
  message_text, message_length, word_count, message_type, message_timestamp, message_hour,
  is_weekend, has_media, media_type, message_length_category, message_detail_level,
  contains_medical_content, contains_purchase_intent, contains_delivery_content, loaded_at"""

# Percentage of views rounded half away from zero with integer arithmetic; 0 unless views > 0.
ENGAGEMENT = """
eng AS (
  SELECT *, views_count + forwards_count + replies_count AS total_engagement,
         CASE WHEN views_count > 0 THEN sign(forwards_count) *
              CAST((20000 * abs(forwards_count) + views_count) // (2 * views_count) AS DOUBLE) / 100 ELSE 0.0 END
           AS forward_rate_percent,
         CASE WHEN views_count > 0 THEN sign(replies_count) *
              CAST((20000 * abs(replies_count) + views_count) // (2 * views_count) AS DOUBLE) / 100 ELSE 0.0 END
           AS reply_rate_percent
  FROM fct)"""

ENGAGEMENT_COLUMNS = """views_count, forwards_count, replies_count, total_engagement,
  forward_rate_percent, reply_rate_percent"""

DETECTION_FACT = """
det AS (
  SELECT f.message_key, i.image_filename, i.detected_object_class, i.confidence_score,
         f.channel_name, f.message_timestamp
  FROM image_detections i LEFT JOIN fct f ON i.message_id = f.message_id)"""

DETECTION_FACT_SCOPED = """
dets AS (
  SELECT s.message_key, i.image_filename, i.detected_object_class, i.confidence_score,
         s.channel_name, s.message_timestamp
  FROM image_detections i
  LEFT JOIN stg s
    ON i.message_id = s.message_id
   AND lower(regexp_replace(regexp_replace(regexp_replace(i.image_filename, '\\.[^./]*$', ''), '_[0-9]+$', ''), '^@', ''))
       = lower(s.channel_name))"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


STAGE_MESSAGES = _with(STAGED) + f"SELECT {STAGED_COLUMNS} FROM stg"

DIM_CHANNELS_SQL = _with(STAGED, DIM_CHANNELS) + "SELECT * FROM dimc"

UNIFY_CHANNELS = "WITH RECURSIVE " + _with(STAGED, DIM_CHANNELS).strip().removeprefix("WITH") + """,
pairs AS (SELECT row_number() OVER () AS pair, * FROM dimc),
linked(a, b) AS (
  SELECT pair, pair FROM pairs
  UNION
  SELECT linked.a, q.pair FROM linked JOIN pairs p ON p.pair = linked.b
  JOIN pairs q ON (p.channel_key = q.channel_key AND p.channel_key <> 'unknown') OR p.channel_id = q.channel_id)
SELECT p.channel_key, p.channel_id,
       coalesce(first(q.channel_key ORDER BY q.last_message_date DESC NULLS LAST, q.channel_key)
                  FILTER (WHERE q.channel_key <> 'unknown'), 'unknown') AS current_name,
       CAST(sum(q.total_messages) AS BIGINT) AS channel_messages
FROM pairs p JOIN linked ON linked.a = p.pair JOIN pairs q ON q.pair = linked.b
GROUP BY p.pair, p.channel_key, p.channel_id"""

DATE_SPINE = _with(STAGED) + "SELECT DISTINCT message_date AS date_key FROM stg WHERE message_date IS NOT NULL"

DAILY_STATS = _with(STAGED, DAILY) + "SELECT * FROM daily"

DIM_DATES_SQL = _with(STAGED, DAILY, DIM_DATES) + "SELECT * FROM dimd"

DIM_SENDERS = _with(STAGED) + """
SELECT sender_id AS sender_key,
       arg_max(sender_username, (message_timestamp IS NOT NULL, message_timestamp, message_key))
         FILTER (WHERE sender_username IS NOT NULL) AS sender_username,
       count(*) AS total_messages, count(DISTINCT channel_name) AS channel_count,
       min(message_timestamp) AS first_message_at, max(message_timestamp) AS last_message_at
FROM stg WHERE sender_id IS NOT NULL GROUP BY sender_id"""

CHANNEL_ENGAGEMENT = _with(STAGED) + """
SELECT channel_name AS channel_key, channel_id,
       avg(coalesce(views, 0)) AS avg_views_per_message,
       avg(coalesce(forwards, 0)) AS avg_forwards_per_message,
       avg(coalesce(replies, 0)) AS avg_replies_per_message
FROM stg WHERE channel_name IS NOT NULL GROUP BY channel_name, channel_id"""

_MARTS = (STAGED, DIM_CHANNELS, DAILY, DIM_DATES)

FCT_MESSAGES = _with(*_MARTS, FACT) + f"SELECT {FACT_COLUMNS} FROM fct"

FCT_MESSAGES_CHANNEL_SCOPED = _with(*_MARTS, FACT_SCOPED) + f"SELECT {FACT_COLUMNS} FROM fct"

MESSAGE_DETAILS = _with(*_MARTS, FACT) + (
    "SELECT message_key, channel_key, sender_id, sender_username, has_text FROM fct"
)

MESSAGE_ENGAGEMENT = _with(STAGED) + """
SELECT message_key, CAST(coalesce(views, 0) AS BIGINT) AS views_count,
       CAST(coalesce(forwards, 0) AS BIGINT) AS forwards_count,
       CAST(coalesce(replies, 0) AS BIGINT) AS replies_count,
       CAST(coalesce(views, 0) AS BIGINT) + coalesce(forwards, 0) + coalesce(replies, 0) AS total_engagement,
       CASE WHEN coalesce(views, 0) > 0 THEN sign(coalesce(forwards, 0)) *
            CAST((20000 * abs(coalesce(forwards, 0)) + views) // (2 * views) AS DOUBLE) / 100 ELSE 0.0 END
         AS forward_rate_percent,
       CASE WHEN coalesce(views, 0) > 0 THEN sign(coalesce(replies, 0)) *
            CAST((20000 * abs(coalesce(replies, 0)) + views) // (2 * views) AS DOUBLE) / 100 ELSE 0.0 END
         AS reply_rate_percent
FROM stg"""

FCT_MESSAGES_FULL = _with(*_MARTS, FACT, ENGAGEMENT) + (
    f"SELECT {FACT_COLUMNS}, sender_id, sender_username, has_text, {ENGAGEMENT_COLUMNS} FROM eng"
)

FCT_IMAGE_DETECTIONS = _with(*_MARTS, FACT, DETECTION_FACT) + "SELECT * FROM det"

FCT_IMAGE_DETECTIONS_CHANNEL_SCOPED = _with(STAGED, DETECTION_FACT_SCOPED) + "SELECT * FROM dets"

DETECTION_COUNTS = _with(*_MARTS, FACT, DETECTION_FACT) + """
SELECT detected_object_class AS product_name, count(*) AS mention_count FROM det GROUP BY 1"""

TOP_PRODUCTS = DETECTION_COUNTS + " ORDER BY mention_count DESC, product_name LIMIT 10"

TOP_PRODUCTS_BY_CHANNEL = _with(STAGED, DETECTION_FACT_SCOPED) + """
SELECT channel_name, product_name, mention_count, CAST(rank AS INTEGER) AS rank FROM (
  SELECT channel_name, detected_object_class AS product_name, count(*) AS mention_count,
         row_number() OVER (PARTITION BY channel_name ORDER BY count(*) DESC, detected_object_class) AS rank
  FROM dets GROUP BY channel_name, detected_object_class)
WHERE rank <= 5"""

CHANNEL_ACTIVITY = _with(*_MARTS, FACT) + """
SELECT channel_name, CAST(message_timestamp AS DATE) AS date, count(*) AS message_count
FROM fct WHERE channel_name = '{channel_name}' GROUP BY 1, 2 ORDER BY date ASC NULLS LAST"""

CHANNEL_DAILY_ACTIVITY = _with(*_MARTS, FACT) + """
SELECT channel_name, CAST(message_timestamp AS DATE) AS date, count(*) AS message_count
FROM fct GROUP BY 1, 2"""

SEARCH_MESSAGES = _with(*_MARTS, FACT) + """
SELECT message_id, channel_name, message_text, message_timestamp FROM fct
WHERE message_text ILIKE '%' || '{query}' || '%' ESCAPE '\\'
ORDER BY message_timestamp DESC NULLS FIRST, message_id, channel_name, message_text LIMIT 50"""

TOPIC_SHARE_BY_CHANNEL = _with(*_MARTS, FACT) + """
SELECT channel_key, count(*) AS messages,
       count(*) FILTER (WHERE contains_medical_content) AS medical_messages,
       count(*) FILTER (WHERE contains_purchase_intent) AS purchase_messages,
       count(*) FILTER (WHERE contains_delivery_content) AS delivery_messages
FROM fct GROUP BY channel_key"""

LATEST_PER_CHANNEL = """
WITH latest AS (
  SELECT t.channel_username, r.*,
         row_number() OVER (PARTITION BY t.channel_username, r.message_id ORDER BY r.id DESC) AS copy
  FROM raw_messages r JOIN tracked_channels t
    ON t.active AND r.channel_name = regexp_replace(t.channel_username, '^@', '')
  WHERE r.message_id IS NOT NULL)
SELECT channel_username, message_id, message_text, message_date, has_media, CAST(rank AS INTEGER) AS rank
FROM (SELECT *, row_number() OVER (PARTITION BY channel_username ORDER BY message_id DESC) AS rank
      FROM latest WHERE copy = 1)
WHERE rank <= 100"""

MEDIA_PATHS = _with(STAGED) + """
SELECT message_key,
       CASE WHEN has_media AND media_type = 'photo'
            THEN 'data/raw/photos/@' || channel_name || '_' || CAST(message_id AS VARCHAR) || '.jpg' END AS media_path
FROM stg"""

DUPLICATE_RAW_LOADS = """
SELECT channel_name, max(message_id) AS message_id, count(*) AS copies, min(id) AS first_id,
       max(id) AS last_id, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM raw_messages GROUP BY channel_name, raw_data HAVING count(*) > 1"""

LAKE_FILE_CHANNELS = """
SELECT file_path, replace(regexp_extract(file_path, '[^/]*$'), '.json', '') AS channel_name
FROM lake_files WHERE file_path LIKE '%.json'"""

_KEYS = _with(*_MARTS, FACT)

CHECKS = {
    "check_raw_id_unique": "SELECT id, count(*) AS n FROM raw_messages WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1",
    "check_raw_id_not_null": "SELECT id, message_id, channel_name, loaded_at FROM raw_messages WHERE id IS NULL",
    "check_channel_key_unique": _with(STAGED, DIM_CHANNELS)
    + "SELECT channel_key, count(*) AS n FROM dimc WHERE channel_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1",
    "check_channel_key_not_null": _with(STAGED, DIM_CHANNELS)
    + "SELECT channel_key, channel_id, total_messages FROM dimc WHERE channel_key IS NULL",
    "check_date_key_unique": _with(STAGED, DAILY, DIM_DATES)
    + "SELECT date_key, count(*) AS n FROM dimd WHERE date_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1",
    "check_date_key_not_null": _with(STAGED, DAILY, DIM_DATES)
    + "SELECT date_key, total_messages FROM dimd WHERE date_key IS NULL",
    "check_message_key_unique": _KEYS
    + "SELECT message_key, count(*) AS n FROM fct WHERE message_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1",
    "check_message_key_not_null": _KEYS + "SELECT message_key, channel_key, message_id FROM fct WHERE message_key IS NULL",
    "check_fct_channel_key_not_null": _KEYS
    + "SELECT message_key, channel_name, channel_id FROM fct WHERE channel_key IS NULL",
    "check_fct_channel_relationship": _KEYS
    + "SELECT message_key, channel_key FROM fct WHERE channel_key IS NOT NULL"
    " AND channel_key NOT IN (SELECT channel_key FROM dimc WHERE channel_key IS NOT NULL)",
    "check_fct_date_key_not_null": _KEYS
    + "SELECT message_key, channel_key, message_timestamp FROM fct WHERE date_key IS NULL",
    "check_fct_date_relationship": _KEYS
    + "SELECT message_key, date_key FROM fct WHERE date_key IS NOT NULL"
    " AND date_key NOT IN (SELECT date_key FROM dimd WHERE date_key IS NOT NULL)",
    "check_message_content": _with(*_MARTS, FACT) + """
SELECT message_key, message_text, has_text, message_length, word_count, message_type, has_media, media_type
FROM fct WHERE
     coalesce(has_text AND (message_text IS NULL OR message_text = ''), false)
  OR coalesce(NOT has_text AND message_text <> '', false)
  OR coalesce(message_text IS NOT NULL AND message_length <> length(message_text), false)
  OR coalesce(word_count < 0, false)
  OR coalesce(message_type = 'text' AND NOT has_text, false)
  OR coalesce(message_type = 'media' AND NOT has_media, false)
  OR coalesce(has_media AND media_type IS NULL, false)
  OR coalesce(message_length_category <> CASE WHEN message_length > 100 THEN 'long'
       WHEN message_length > 50 THEN 'medium' WHEN message_length > 0 THEN 'short' ELSE 'empty' END, false)
  OR coalesce(message_detail_level <> CASE WHEN word_count > 20 THEN 'detailed'
       WHEN word_count > 10 THEN 'moderate' WHEN word_count > 0 THEN 'brief'
       WHEN word_count IS NOT NULL THEN 'empty' END, false)""",
    "check_message_engagement": _with(*_MARTS, FACT, ENGAGEMENT) + """
SELECT message_key, views_count, forwards_count, replies_count, total_engagement,
       forward_rate_percent, reply_rate_percent
FROM eng WHERE
     total_engagement <> views_count + forwards_count + replies_count
  OR views_count < 0 OR forwards_count < 0 OR replies_count < 0
  OR (views_count > 0 AND (forwards_count > views_count OR replies_count > views_count
      OR forward_rate_percent > 100 OR reply_rate_percent > 100))""",
}


BUILD_WAREHOUSE = _with(*_MARTS, FACT, DETECTION_FACT) + """
SELECT 'stg_messages' AS name, 'view' AS kind, (SELECT count(*) FROM stg) AS row_count
UNION ALL SELECT 'dim_channels', 'table', (SELECT count(*) FROM dimc)
UNION ALL SELECT 'dim_dates', 'table', (SELECT count(*) FROM dimd)
UNION ALL SELECT 'fct_messages', 'table', (SELECT count(*) FROM fct)
UNION ALL SELECT 'fct_image_detections', 'table', (SELECT count(*) FROM det)"""

QUALITY_REPORT = "SELECT check_name, failures, failures = 0 AS passed FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS check_name, (SELECT count(*) FROM ({sql})) AS failures" for name, sql in CHECKS.items()
) + "\n)"

#: Words whose share of a month's messages rose most against the month before.
TRENDING_WORDS = r"""
WITH texts AS (
  SELECT date_trunc('month', message_date)::DATE AS month, channel_name, message_id, message_text
  FROM raw_messages WHERE message_id IS NOT NULL AND message_date IS NOT NULL AND message_text IS NOT NULL
), totals AS (
  SELECT month, count(DISTINCT (channel_name, message_id)) AS total FROM texts GROUP BY ALL
), words AS (
  SELECT DISTINCT month, channel_name, message_id, lower(unnest(regexp_extract_all(message_text, '[\p{L}\p{M}\p{Nd}]+'))) AS word FROM texts
), used AS (
  SELECT month, word, count(*) AS n FROM words GROUP BY ALL
), risen AS (
  SELECT a.month, a.word, a.n AS messages, a.n / t.total AS share, a.n / t.total - coalesce(b.n, 0) / p.total AS rise,
    a.n::HUGEINT * p.total - coalesce(b.n, 0)::HUGEINT * t.total AS exact
  FROM used a JOIN totals t ON t.month = a.month JOIN totals p ON p.month = a.month - INTERVAL 1 MONTH
  LEFT JOIN used b ON b.word = a.word AND b.month = p.month
)
SELECT strftime(month, '%Y-%m') AS year_month, row_number() OVER (PARTITION BY month ORDER BY exact DESC, word)::INTEGER AS rank, word, messages, share, rise
FROM risen WHERE exact > 0 QUALIFY rank <= 20
"""
