"""PII detection and redaction using exact patterns, plus a BiLSTM-CRF for the cases they miss."""
