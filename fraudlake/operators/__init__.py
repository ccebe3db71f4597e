"""Shared, skew-tolerant DataFrame operators. None of them processes a hot key in a single task."""
