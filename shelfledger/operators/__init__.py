"""Generic, skew-resistant DataFrame operators. None of them sends all rows of a hot key to a single task."""
