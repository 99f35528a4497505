"""Readers of landed files and the stock master; sinks for processed outputs."""
