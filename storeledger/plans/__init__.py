"""Analytical jobs built from the operators, and their reference SQL."""
