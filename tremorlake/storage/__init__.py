"""Storage layer: Parquet tables and logs, GeoJSON layers and shared scratch space."""
