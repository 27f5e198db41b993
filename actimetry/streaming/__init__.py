"""Incremental ingestion with Structured Streaming: game events and exam
attempts land from their topics exactly once, resumable from a checkpoint."""
