"""Default thresholds. Every function that uses one also accepts it as an argument."""

from datetime import timedelta

# Number of records per batch of a raw file.
BATCH_ROWS = 100_000
# Maximum designation length, in words, allowed in the gold table.
MAX_TOKENS = 300
# Minimum number of gold rows for an unmatched panel to be sent to the model.
MIN_PANEL_ROWS = 5
# Minimum confidence for a model result to be audited.
AUDIT_THRESHOLD = 0.85
# Number of most frequent panels used for taxonomy induction, and number of panels per request.
INDUCTION_PANELS = 500
INDUCTION_BATCH_SIZE = 100
# Target file size when compacting small data files.
TARGET_FILE_BYTES = 256 << 20
# How long an hourly call-count window accepts late data after it ends.
HOURLY_GRACE_PERIOD = timedelta(hours=24)
# Maximum delay between a reply and its audit, equal to the request timeout.
AUDIT_DEADLINE = timedelta(seconds=30)
# Maximum expected lateness of a logged audit, relative to the latest audit.
MAX_LOG_LATENESS = timedelta(days=14)
# Maximum gap between two failed calls in the same outage.
OUTAGE_GAP = timedelta(minutes=10)
# Time window over which the model's failure rate is computed.
FAILURE_PERIOD = timedelta(hours=24)
