"""Approximate queries using mergeable sketches, for data too large to count or sort exactly."""
