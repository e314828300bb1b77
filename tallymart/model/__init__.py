"""The star schema, and the joins and aggregations that it shares with the reports."""
