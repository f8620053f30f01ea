"""Readers and writers: typed tables, raw feed recordings, topic logs."""
