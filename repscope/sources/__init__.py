"""Scans and sinks: project tables, the comment log, the result store."""
