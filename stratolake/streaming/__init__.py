"""Structured Streaming jobs over landed Bronze rows, payloads and bodies.

Sources are file streams with declared schemas (never inferred). Sinks are
written per micro-batch through ``foreachBatch`` into folders keyed by the
batch id, or by keyed merges, so a replayed micro-batch after a restart
overwrites its own output instead of adding to it; progress and state live in
the checkpoint folder.
"""
