"""Reports over both stored catalogs: by day, by region, by magnitude and as map layers."""
