"""Reusable DataFrame operators from which the jobs are composed."""
