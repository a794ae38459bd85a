"""Reading the nested export and the JSON feed, and storing result tables."""

from clickstar.sources.events import flat_event_rows, publish_view, read_deliveries, read_events
from clickstar.sources.tables import TableStore, shared_root

__all__ = [
    "TableStore",
    "flat_event_rows",
    "publish_view",
    "read_deliveries",
    "read_events",
    "shared_root",
]
