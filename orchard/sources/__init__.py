"""Parsers and readers for raw inputs."""
