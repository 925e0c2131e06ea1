"""Readers and writers: stored tables, topics, message codecs and keyed sinks."""
