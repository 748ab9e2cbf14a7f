"""Structured Streaming jobs that update warehouse tables as files arrive.

Snapshots can arrive weeks late and must still be processed, so no job drops rows by watermark.
Results do not depend on batch boundaries, arrival order or restarts.
"""
