"""Detect and repair claim lines that were priced under the wrong provider network."""
