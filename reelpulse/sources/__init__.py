"""Typed table scans, JSON payload readers and file-based sources and sinks."""
