"""Decoding, alert digests and service health reports for queued log messages."""
