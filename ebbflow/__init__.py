"""ebbflow: revenue analytics over relational tables that keep changing.

Change logs of inserts and deletes are reduced to live rows by admission
rules, joined so that deletes retract earlier results, and aggregated into
per-nation revenue views, in batch or with Structured Streaming.
"""

__version__ = "0.1.0"
