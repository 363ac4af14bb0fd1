"""Readers and writers: typed change logs, the text change feed and sinks."""
