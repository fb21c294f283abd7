"""Prepare text corpora for training language models: score, filter, deduplicate, redact, pack."""

from tremorlake.operators.execution import register_pickle_by_value

register_pickle_by_value(__name__)
