"""Encoders and decoders for wire formats, implemented as Column expressions."""
