"""Structured Streaming jobs over the usage topic: archive, quarantine and closed-window totals."""
