"""Models trained on the ingested feeds.

Supervised models use a time-based split: they train on data before a cutoff and are scored on data after it,
so that their predictions can be compared with the ground truth.
"""

from datetime import UTC, datetime

TRAINING_CUTOFF = datetime(2025, 3, 8, tzinfo=UTC)
