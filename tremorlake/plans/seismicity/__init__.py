"""Spatiotemporal event analyses: duplicate detection, earthquake sequences and hotspots."""
