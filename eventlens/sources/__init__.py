"""Readers and writers at the edges of the jobs: tables, CSV logs, topics, keyed tables."""
