"""Incremental loads that update stored tables without a full rebuild.

Every update is a numbered load (see `tallymart.storage.loads`). Loads are idempotent, and an
interrupted load can be safely retried.
"""
