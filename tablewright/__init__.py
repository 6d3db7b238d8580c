"""tablewright: turn raw tables into tested, analysis-ready tables on Spark.

The library covers the transform step of an ELT flow:

* ``sources``    read declared source tables and typed seed files (CSV).
* ``functions``  column jobs (hashes, surrogate keys, split parts, time shifts).
* ``operators``  materializations (table, view, ephemeral), incremental loads
                 (append, delete+insert, merge, partition overwrite), schema
                 evolution, type-2 snapshots and data tests.
* ``streaming``  keyed upserts of arriving files through Structured Streaming.
* ``plans``      the shop project's models and recurring jobs built from the
                 pieces above.

Every mutation is a pure function from DataFrames to a DataFrame followed by a
write that builds under a side name and swaps, so Catalyst plans the work and
a failed build never leaves a half-written table behind.
"""

__version__ = "0.1.0"
