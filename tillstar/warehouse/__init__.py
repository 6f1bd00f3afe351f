"""Persistent tables and views that any later session can open given only their location."""

from tillstar.warehouse.store import (
    ConcurrentWriteError,
    ReadOnlyError,
    Transaction,
    Warehouse,
    companion,
    open_warehouse,
)
from tillstar.warehouse.views import Overlay, SqlView

__all__ = [
    "ConcurrentWriteError",
    "Overlay",
    "ReadOnlyError",
    "SqlView",
    "Transaction",
    "Warehouse",
    "companion",
    "open_warehouse",
]
