"""Table sources and sinks: Parquet exports, headed CSV files and named tables."""

from churnlens.sources.tables import BillingTables, load_billing_tables, read_table

__all__ = ["BillingTables", "load_billing_tables", "read_table"]
