"""Jobs that read a table as a stream, process new records, and return the resulting table."""

from veilframe.plans.streams.incremental import (
    stream_anonymous_release,
    stream_budget_monitor,
    stream_ldp_counts,
    stream_vote_tally,
)

__all__ = [
    "stream_anonymous_release",
    "stream_budget_monitor",
    "stream_ldp_counts",
    "stream_vote_tally",
]
