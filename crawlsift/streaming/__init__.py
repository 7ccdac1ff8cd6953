"""Structured Streaming jobs for incoming pages, requests and contact hits."""
