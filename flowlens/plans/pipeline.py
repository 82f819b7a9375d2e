"""The shared front half of every job: select files, keep monitored lines, parse."""

from __future__ import annotations

from pyspark.sql import DataFrame

from flowlens.config import DEFAULTS, FlowDefaults
from flowlens.operators.parse import monitored_lines, parse_flow_lines, valid_flows
from flowlens.sources.selection import selected_lines
from flowlens.sources.tables import FlowLogTables


def lines_of(tables: FlowLogTables, cfg: FlowDefaults = DEFAULTS) -> DataFrame:
    """(source_file, value) of every line of every selected file."""
    return selected_lines(tables.lines, tables.listing, cfg)


def parsed_of(tables: FlowLogTables, cfg: FlowDefaults = DEFAULTS) -> DataFrame:
    """Parsed monitored lines of selected files: flows and rejects together."""
    return parse_flow_lines(monitored_lines(lines_of(tables, cfg), cfg), cfg)


def flows_of(tables: FlowLogTables, cfg: FlowDefaults = DEFAULTS) -> DataFrame:
    """Valid typed flows of selected files."""
    return valid_flows(parsed_of(tables, cfg))
