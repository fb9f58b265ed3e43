"""Readers and writers: log tables, topics and landed folders."""
