"""Structured Streaming: snapshots in, news and mart versions out."""
