"""Outputs: export lines, zone-split text files, the results table, the audit."""
