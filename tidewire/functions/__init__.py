"""Column-level building blocks: text, time and JSON helpers."""
