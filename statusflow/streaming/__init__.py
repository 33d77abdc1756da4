"""Structured Streaming forms of the jobs: stateful tracking, routing, loads."""
