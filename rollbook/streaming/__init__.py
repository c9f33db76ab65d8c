"""Structured Streaming jobs that keep warehouse tables current as records arrive.

Records may arrive arbitrarily late, so no watermark could expire the state of these jobs. They
store it in the warehouse tables instead, and commit all changes from a micro-batch in one
transaction. Replays are idempotent: a batch that Spark reruns after a restart is detected by its
batch number, or by the file ledger, and changes nothing.
"""
