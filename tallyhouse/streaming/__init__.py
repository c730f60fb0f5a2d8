"""Structured Streaming pipelines that apply the warehouse's transformation rules to incoming rows."""
