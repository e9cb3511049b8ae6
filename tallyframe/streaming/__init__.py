"""Structured Streaming jobs. Each reads a table as a stream of arriving
files, keeps its progress and state in a checkpoint, and converges to the
batch result however the input is split into micro-batches or restarted."""
