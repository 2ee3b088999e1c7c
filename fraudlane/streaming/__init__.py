"""Structured Streaming jobs: file ingestion, deduplication, windowed alerts and the
continuous triage run.  Every query keeps a checkpoint, so a restart resumes where the
last committed micro-batch ended."""
