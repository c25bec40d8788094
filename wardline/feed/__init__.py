"""Batch jobs over the change feed that updates the archive.

Each message is a full record, either new or corrected, and may be replayed. The latest update for an
encounter is the one with the latest change time, with ties broken by the highest ``update_id``.
"""
