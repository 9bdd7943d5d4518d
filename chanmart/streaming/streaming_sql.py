"""What the streaming jobs hold once every input has arrived, as plain SQL (DuckDB dialect).

Each equals the batch result over the whole table, whatever the batch boundaries.
"""

CHANNEL_DAILY_COUNTS = """
SELECT channel_name, CAST(message_date AS DATE) AS date, count(*) AS message_count
FROM raw_messages WHERE message_id IS NOT NULL GROUP BY 1, 2"""

DETECTION_COUNTS = """
SELECT detected_object_class AS product_name, count(*) AS mention_count FROM image_detections GROUP BY 1"""
