"""flowlens: router flow-log analytics on Spark.

Turns directories of plain-text flow dumps into typed flow tables, keeps the
traffic that touches the monitored networks, and profiles every host and
minute with 32 traffic metrics, plus a set of analyses built on the same
flows. Everything is expressed with DataFrame operations so that Catalyst
plans it and the work spreads over the cluster.
"""

from flowlens.config import FlowDefaults, DEFAULTS

__all__ = ["FlowDefaults", "DEFAULTS"]
