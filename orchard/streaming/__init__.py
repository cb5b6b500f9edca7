"""Structured Streaming jobs over folders of arrival-ordered files."""
