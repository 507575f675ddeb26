"""Column expressions: message decoding and encoding, and day arithmetic."""

from tickwire.functions.calendar import dmy_day, utc_day, weekdays_between
from tickwire.functions.codec import (bar_json, bar_key, bar_message_value, is_number,
                                      message_date, parse_object, payload_text, vendor_day)

__all__ = ["bar_json", "bar_key", "bar_message_value", "dmy_day", "is_number",
           "message_date", "parse_object", "payload_text", "utc_day", "vendor_day",
           "weekdays_between"]
