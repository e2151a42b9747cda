"""Reusable DataFrame steps: header rule, validation, sizing and ranking."""
