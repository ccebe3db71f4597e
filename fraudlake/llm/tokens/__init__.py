"""Tokenization, sequence packing and binary token file storage."""
