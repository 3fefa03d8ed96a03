"""Structured Streaming jobs over the change logs and the reply log.

Progress and operator state live in each query's checkpoint folder; results go to
keyed upsert tables written idempotently per micro-batch, so a query stopped at
any point and restarted from its checkpoint ends with the same table, without
losing or double counting a row.
"""
