"""Column expressions shared by the operators (all JVM-side built-ins)."""

from flowlens.functions.markers import is_monitored, zone_of
from flowlens.functions.timefmt import minute_label, end_minute

__all__ = ["is_monitored", "zone_of", "minute_label", "end_minute"]
