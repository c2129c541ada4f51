"""The detection rule shared by every detector.

A host (an IP address, compared as exact text) is a bot when it made at least
``min_clicks`` clicks within a closed span of ``window_ms`` milliseconds.  Only
clicks within ``retention_ms`` of the host's own last-seen click count, so a ban
ages out on the host's clock.  The tumbling detector also drops clicks at or
behind a global event-time watermark that trails the largest click time seen in
earlier micro-batches by ``watermark_ms``.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Rule:
    """Parameters of the burst rule; the defaults are the production values."""

    min_clicks: int = 20
    window_ms: int = 10_000
    retention_ms: int = 600_000
    watermark_ms: int = 600_000

    def __post_init__(self) -> None:
        if self.min_clicks < 1:
            raise ValueError("min_clicks must be at least 1")
        if self.window_ms < 1 or self.retention_ms < 0 or self.watermark_ms < 0:
            raise ValueError("window_ms must be positive, retention and watermark non-negative")


DEFAULT_RULE = Rule()
