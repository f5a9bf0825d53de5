"""Column-level functions: message decoding, UTC calendar parts, text to integer, rescaling."""
