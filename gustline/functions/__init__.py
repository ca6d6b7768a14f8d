"""Column expressions shared by every job: time, numbers, bands, maps, messages."""

from gustline.functions.bands import BAND_LIMITS, BAND_NAMES, generation_band
from gustline.functions.messages import (
    decode_envelope,
    encode_json,
    envelope_fields,
    has_signals_object,
    message_shape,
    payload_text,
    quarantine_reason,
)
from gustline.functions.numbers import PLAIN_DECIMAL, finite_number, is_number_text, is_unreadable, reading_number
from gustline.functions.signals import canonical_signals, pack_signals
from gustline.functions.time import (
    DAY_FIRST_PATTERN,
    parse_reading_time,
    utc_date,
    utc_day_start,
    utc_floor,
    utc_hour,
    utc_hour_start,
    utc_month,
    utc_slot_start,
)

__all__ = [
    "BAND_LIMITS", "BAND_NAMES", "DAY_FIRST_PATTERN", "PLAIN_DECIMAL",
    "canonical_signals", "decode_envelope", "encode_json", "envelope_fields", "finite_number", "generation_band",
    "has_signals_object", "is_number_text", "is_unreadable", "message_shape",
    "pack_signals", "parse_reading_time", "payload_text", "quarantine_reason",
    "reading_number", "utc_date", "utc_day_start", "utc_floor", "utc_hour",
    "utc_hour_start", "utc_month", "utc_slot_start",
]
