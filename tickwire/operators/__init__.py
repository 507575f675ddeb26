"""DataFrame-to-DataFrame steps shared by the jobs."""

from tickwire.operators.keyed import latest_per_key
from tickwire.operators.sequence import with_previous
from tickwire.operators.status import classify_messages, ok_bars

__all__ = ["classify_messages",
           "latest_per_key", "ok_bars", "with_previous"]
