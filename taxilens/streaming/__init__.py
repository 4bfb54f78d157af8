"""Structured Streaming jobs over arriving trip files.

Every stream keeps its progress in a checkpoint folder under the session's
reliable checkpoint location, and every sink is exactly-once: the file sink
commits through its own log, and `foreachBatch` sinks overwrite the folder
of their batch id, so a batch replayed after a failure replaces what it
wrote before instead of adding to it.
"""
