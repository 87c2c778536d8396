"""Envelope reading, endpoint fetching, and writers for tables, snapshots and exports."""
