"""Structured Streaming jobs over the report export, the update drops and scoring requests."""
