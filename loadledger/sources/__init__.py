"""Readers and writers for the web source, landed responses, CSV archives and the store."""
