"""Structured Streaming jobs for silver ingestion and live monitoring.

Each `start_*` function returns the running query. By default the query processes all available data
and stops, and a restart resumes from its checkpoint; pass `trigger={"processingTime": "1 minute"}`
to keep it running. Late data is never dropped. Purchase records have no event time, so their jobs
use no watermark; the model reply jobs that do use one are built on `event_time`.
"""
