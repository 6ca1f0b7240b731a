"""Structured Streaming forms of the queries.

``ingest`` takes each record in once and writes what a job makes of it to tables. The other modules are
built on it: ``counts`` for results that add up, ``ordered`` for those that depend on the order of events,
``pairs``, ``lookups``, ``settlement`` and ``conversions``. ``running`` keeps jobs going until they are
stopped, and ``jobs`` wires the feeds to them.
"""
