"""Skew-resistant DataFrame transformations. None sends an entire group to a single task."""
