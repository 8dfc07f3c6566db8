"""Continuous versions of the admission rules, the daily shipment totals, the
stock ledger and the sales-gap report, on Structured Streaming.

Every stream reads files with the declared schema, keeps its progress in a
checkpoint folder, and can be stopped and restarted without losing or
repeating work. No watermark is used: late rows are processed, never dropped.
"""
