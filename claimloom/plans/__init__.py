"""Shared job utilities: run context, input size estimation and lineage truncation."""
