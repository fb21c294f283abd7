"""Statistical models fitted to the catalogs."""
