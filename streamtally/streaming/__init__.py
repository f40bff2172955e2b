"""Incremental forms of the jobs on Structured Streaming: file and Kafka sources,
checkpointed sinks and micro-batch writers."""
