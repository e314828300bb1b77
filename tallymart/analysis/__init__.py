"""Analyses that extend the fifteen reports. As in the reports, duplicate lines are counted."""
