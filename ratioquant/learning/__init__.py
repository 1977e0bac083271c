"""Models trained on the hits and ratios, always evaluated on held-out rows."""
