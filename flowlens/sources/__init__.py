"""Inputs: flow-log tables or directories, the directory listing, the ledger."""
