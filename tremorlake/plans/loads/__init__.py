"""Jobs that load the stored tables and keep them up to date."""
