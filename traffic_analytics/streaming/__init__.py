"""Structured Streaming jobs: keep counters current as visit and request
log files arrive.  Each job checkpoints its progress and state, writes each
micro-batch idempotently (a replayed batch overwrites its own output) and
can be stopped and restarted from its checkpoint."""
