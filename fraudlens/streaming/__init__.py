"""Structured Streaming jobs over the arriving feeds.

Each job reads a feed with ``readStream`` and the declared schema and applies
every micro-batch with ``foreachBatch`` to tables it maintains: the current
version of every transaction (or every login), and the monitor's result. The
stream's checkpoint records which input has been applied; the table updates
are idempotent merges, so a batch replayed after a crash or a restart changes
nothing twice. Late rows are merged wherever their event time falls.
"""
