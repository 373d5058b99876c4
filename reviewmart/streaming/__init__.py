"""Structured Streaming jobs over arriving review and check-in lines.

Every job reads files as they land, keeps its progress (source offsets and
operator state) in a checkpoint folder, and writes its output idempotently, so
stopping it and starting it again from the same checkpoint gives the result of
one uninterrupted run.
"""

from reviewmart.streaming.jobs import (
    business_running_rating,
    checkin_daily_counts,
    daily_review_counts,
    late_review_report,
    review_ingest,
)

__all__ = [
    "business_running_rating",
    "checkin_daily_counts",
    "daily_review_counts",
    "late_review_report",
    "review_ingest",
]
