"""Streamed feeds: envelopes, routing, current state and freshness."""
