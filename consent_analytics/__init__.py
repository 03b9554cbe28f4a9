"""Consent analytics on Spark.

Web-traffic and consent events arrive as hourly JSON deliveries. This package
turns them into clean events and consent metrics with plain DataFrame
functions: deduplicate deliveries, validate, decode the consent token, and
aggregate per hour, site and country. Every step takes and returns a
``DataFrame`` so steps compose with ``DataFrame.transform``.
"""

from consent_analytics.model import CLEAN_SCHEMA, RAW_SCHEMA, REPORT_COLUMNS, VOCABULARY

__all__ = ["CLEAN_SCHEMA", "RAW_SCHEMA", "REPORT_COLUMNS", "VOCABULARY"]
