"""Structured Streaming jobs that keep warehouse tables up to date.

None of them uses a watermark: ledger lines must be counted however late they arrive, and holds never expire.
Their results do not depend on arrival order, batch boundaries or restarts.
"""
