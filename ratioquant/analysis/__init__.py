"""Workflow diagnostics and downstream comparisons of protein ratios."""
