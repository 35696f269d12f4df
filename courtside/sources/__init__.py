"""Readers of the raw feed tables and decoders of fetched payloads."""
