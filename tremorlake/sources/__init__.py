"""Readers that load raw documents and stored tables into typed DataFrames."""
