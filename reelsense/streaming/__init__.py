"""Structured Streaming jobs over the topic tables.

Every job de-duplicates messages on (partition, offset) with streaming
state, keeps its progress and running state in a checkpoint, and publishes
each micro-batch at most once per batch id (see
``reelsense.sinks.publish_batch_once``).  The functions here take a
streaming DataFrame and output folders and return the started query, so the
same job runs over a Kafka topic, a growing folder or a fixed table.
"""
