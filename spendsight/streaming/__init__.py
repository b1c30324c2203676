"""Structured Streaming jobs over arriving activity records.

Records arrive as files in a landing folder, in ``loaded_at`` order. A later
delivery of a ``performance_id`` replaces the earlier one.

* ``deliveries``: files each batch in a table and turns it into signed changes
  (take back the old contribution, add the new one).
* ``totals`` and ``alerts``: running results, brought up to date by each batch.
* ``fact``: the star fact, upserted by each batch.

Progress lives in a checkpoint folder and everything else in tables, so a restarted
query resumes without counting any record twice. No watermark is set: a record is never
dropped for arriving late, and a late record updates its old day or campaign.
"""
