"""The fifteen business reports.

Each report joins only the tables it needs and drops unmatched lines, so totals differ between
reports; `tallymart.quality.reconciliation` quantifies the differences. Lines are not deduplicated,
strings are compared exactly, and results are returned in rank order.
"""
