"""Structured Streaming jobs over the ledger, change log, transfer requests and payroll batches."""
