"""Structured Streaming jobs: rolling scoring, micro-batch scoring, ingest and live reports."""
