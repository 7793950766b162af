"""Readers of the landed tables and decoders of raw exchange responses."""
