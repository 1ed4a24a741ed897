"""Incremental lakehouse updates with Structured Streaming, using the same operators as the batch jobs.

Each job in ``jobs`` returns an unstarted stream writer. Set a trigger and start it to run it continuously,
or pass it to ``sinks.catch_up`` to process the available data and stop. ``chain`` and ``cutoff`` publish after each
complete delivery, so they always run in catch-up mode and are meant to be scheduled.
"""
