"""Readers for the service's raw tables, as batch or as stream."""

from reelsense.sources.tables import read_table, stream_table, topic_messages, topic_stream

__all__ = ["read_table", "stream_table", "topic_messages", "topic_stream"]
