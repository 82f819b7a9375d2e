"""Defaults of the flow-log jobs, all overridable per call.

The values below decide the numbers the jobs produce, so they are kept
exactly as the established collector tooling defines them.
"""

from __future__ import annotations

from dataclasses import dataclass, field


# Substrings that mark an address as belonging to a monitored network.
MONITORED_MARKERS: tuple[str, ...] = ("202.113.", "59.67.")

# Unit tokens in the packet and byte columns and their multipliers:
# M is 2^10 and G is 2^20 (a thousandth of the usual meaning, on purpose).
UNIT_FACTORS: dict[str, int] = {"M": 1024, "G": 1048576}

# Name prefix of capture files in the log directory.
FILE_PREFIX = "nfcapd"

# Width of the time bucket a flow is assigned to, by its end time.
BUCKET_SECONDS = 60

# A flow lasting more than this many milliseconds is "long".
LONG_FLOW_MS = 1000

# Lower edges of the flow-size classes after the first: [0,100), [100,500),
# [500,1000), [1000, up).
SIZE_BIN_EDGES: tuple[int, ...] = (100, 500, 1000)

# Reasons a monitored line can be rejected by the parser, in checking order.
REJECT_REASONS: tuple[str, ...] = ("token_count", "timestamp", "duration", "endpoint", "quantity")


@dataclass(frozen=True)
class FlowDefaults:
    """Bundle of the tunable constants, passed to the operators."""

    markers: tuple[str, ...] = MONITORED_MARKERS
    match: str = "substring"  # or "prefix"
    units: dict[str, int] = field(default_factory=lambda: dict(UNIT_FACTORS))
    prefix: str = FILE_PREFIX
    bucket_seconds: int = BUCKET_SECONDS
    long_flow_ms: int = LONG_FLOW_MS
    size_edges: tuple[int, ...] = SIZE_BIN_EDGES


DEFAULTS = FlowDefaults()
