"""Structured Streaming jobs over an incoming JSON Lines folder."""
