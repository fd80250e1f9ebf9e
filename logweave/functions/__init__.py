"""Column expressions shared by the plans."""

from logweave.functions.fields import field, has_fields, field_count
from logweave.functions.events import (
    EVENT_FIELDS, STANDARD_EVENT_TYPES, parse_events, mentions_any)
from logweave.functions.names import fold_name

__all__ = ["field", "has_fields", "field_count", "EVENT_FIELDS", "STANDARD_EVENT_TYPES",
           "parse_events", "mentions_any", "fold_name"]
