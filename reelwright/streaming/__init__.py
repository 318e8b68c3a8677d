"""Structured Streaming jobs that incrementally update tables as feed files arrive.

Each ``follow_*`` function takes a stream, processes the available data and returns. Later calls,
e.g. from a scheduler, resume from the checkpoint. The ``stream_*`` entry points replay a stored
feed through one of these functions, stopping and restarting the query partway through.
"""
