"""Load, validate and report on large earthquake catalogs with Apache Spark."""
