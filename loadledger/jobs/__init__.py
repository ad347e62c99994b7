"""Idempotent batch jobs, each of which reads its input and writes its output tables."""
