"""Atomic writers that leave either the old data or the new data, never a mix of both."""
