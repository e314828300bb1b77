"""Narrow drill-down extracts, each exposing one intermediate step of the model or reports."""
