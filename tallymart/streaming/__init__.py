"""Structured Streaming jobs that update tables incrementally as order headers and lines arrive.

Late data must never be dropped, so there is no watermark to evict entries from Spark's state
store. Instead, the output table holds the state and each micro-batch is merged into it. This also
keeps adaptive query execution enabled, which stateful operators would disable, so a skewed order,
product or card key in a batch is still split across many tasks.

The static tables in a `source` folder are reloaded for each batch, so they can be refreshed
between batches.
"""
