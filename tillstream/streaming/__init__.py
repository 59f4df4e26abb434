"""Structured Streaming jobs that consume the topic, and utilities for running them."""
