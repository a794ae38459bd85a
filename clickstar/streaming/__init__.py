"""Structured Streaming jobs over the export and the JSON feed.

Streams read files as they land (``readStream`` over a folder with the fixed
schema) and keep restartable checkpoints. Stateless parsing writes to file
sinks, which are exactly-once by their own commit log. Marts whose rows can
change when a later row arrives are maintained in ``foreachBatch`` against
versioned stored tables: each micro-batch commits a new version tagged with its
batch id, and a batch that already committed is skipped when a restart replays
it, so no row is counted twice or missed.
"""
