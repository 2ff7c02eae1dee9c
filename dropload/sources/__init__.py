"""Readers and executor-side decoders of delivered files."""
