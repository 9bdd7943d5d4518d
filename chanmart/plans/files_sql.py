"""The file jobs' results written as plain SQL (DuckDB dialect) over the tables they read.

Used by the tests as an independent statement of each job's output.
"""

PHOTO_MESSAGE_IDS = r"""
SELECT file_path, regexp_extract(file_path, '[^/]*$') AS image_filename,
       TRY_CAST(regexp_extract(regexp_extract(file_path, '[^/]*$'), '_([0-9]+)\.jpg$', 1) AS BIGINT) AS message_id
FROM photos
WHERE regexp_matches(regexp_extract(file_path, '[^/]*$'), '_[0-9]+\.jpg$')
  AND TRY_CAST(regexp_extract(regexp_extract(file_path, '[^/]*$'), '_([0-9]+)\.jpg$', 1) AS BIGINT) IS NOT NULL"""

PHOTOS_FOR_MESSAGES = """
SELECT e.message_id, e.media_path, p.file_path AS image_path
FROM message_exports e JOIN photos p
  ON e.media_path <> '' AND regexp_extract(e.media_path, '[^/]*$') = regexp_extract(p.file_path, '[^/]*$')"""

SCAN_PHOTO_FOLDER = r"""
SELECT file_path, size_bytes AS length, content FROM photos
WHERE regexp_matches(file_path, '^data/raw/photos/[^/]*\.jpg$')"""

EXPORT_MESSAGES_CSV = "SELECT export_file, count(*) AS rows FROM message_exports GROUP BY export_file"

READ_MESSAGE_CSV = "SELECT * FROM message_exports"

LOAD_DETECTIONS_CSV = "SELECT * FROM image_detections"
