"""Reading the warehouse tables and writing results."""

from stockflow.sources.tables import Warehouse, load_warehouse, scan_table

__all__ = ["Warehouse", "load_warehouse", "scan_table"]
