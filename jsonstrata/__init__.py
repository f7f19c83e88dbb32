"""jsonstrata: versioned JSON ingestion, normalisation and dimensional modelling on Spark.

The library turns raw responses fetched from a paged REST API into

* an append-only raw history that keeps every distinct payload version of every URL,
* sixteen typed, validated tables with quarantine for rejected rows, and
* a small star schema (catalog, type, ability, move dimensions, a type matchup
  matrix, battle statistics and a move-pool bridge), gated before publication.

Everything is expressed with the DataFrame API so Catalyst plans the work and it
scales with the cluster.  See ``README.md`` for the layout.
"""

__version__ = "0.1.0"
