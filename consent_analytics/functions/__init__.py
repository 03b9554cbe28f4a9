"""Column expressions: consent token decoding, event time parsing, rounding."""

from consent_analytics.functions.consent import (
    consent_flag,
    decode_token,
    token_is_object,
    token_list,
)
from consent_analytics.functions.eventtime import datehour_start, event_hour, event_time
from consent_analytics.functions.rounding import half_up_ratio

__all__ = [
    "consent_flag",
    "decode_token",
    "token_is_object",
    "token_list",
    "datehour_start",
    "event_hour",
    "event_time",
    "half_up_ratio",
]
