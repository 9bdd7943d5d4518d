"""chanmart: a PySpark analytics library for messages and photos from public chat channels.

Raw JSON message files, scraper CSV exports and photo folders are loaded into raw tables,
cleaned into a star schema (staged messages, channel and date dimensions, message and
image-detection facts), checked for data quality and summarised into reports. Every
transform is a lazy ``DataFrame -> DataFrame`` function; jobs that write tables live in
``chanmart.plans`` and continuous versions in ``chanmart.streaming``.
"""

__version__ = "0.1.0"
