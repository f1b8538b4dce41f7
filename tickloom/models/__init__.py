"""Models fitted on bars and ticks with MLlib."""
