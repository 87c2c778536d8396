"""Structured Streaming versions of the loads and the fetch-log reports."""
