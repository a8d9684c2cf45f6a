"""Structured Streaming jobs that keep warehouse tables up to date.

Each returns an unstarted writer, so the caller chooses the trigger. None uses a watermark, because quality checks
must count every row however late it arrives. Batches are idempotent, so retrying one after a restart is safe.
"""
