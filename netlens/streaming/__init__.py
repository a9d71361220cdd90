"""Structured Streaming jobs.

Landed tables are read as file streams: a folder where collectors drop
Parquet files, or a glob naming them.  Each job keeps its progress in a
checkpoint and its state as versioned tables (see
:class:`netlens.sinks.store.VersionedStore`), committed per micro-batch, so
a restart neither re-applies nor skips input.
"""
