"""Readers of the job inputs and of delivered CSV extracts."""
