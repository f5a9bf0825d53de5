"""Readers: the event archive, the usage topic, the user dimension and the yearly series."""
