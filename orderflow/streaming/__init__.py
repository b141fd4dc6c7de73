"""Structured Streaming: durable sinks, the live report queries and the multi-query app."""
