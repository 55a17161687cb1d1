"""Reusable DataFrame operators for plans and jobs."""
