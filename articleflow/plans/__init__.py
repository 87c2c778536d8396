"""End-to-end jobs that validate, write, merge and report: loads, exports, maintained tables."""
