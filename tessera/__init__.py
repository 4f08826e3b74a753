"""tessera: versioned, chunked storage of large geo-located daily tables on Spark.

The library loads raw sources under a declared spec, fingerprints every row,
lays rows out as sorted, size-capped chunks keyed on rounded coordinates and
month, describes the chunks in a queryable manifest, and keeps versions as
snapshots plus changesets so any version can be read or rebuilt.

Everything is expressed as DataFrame operations that Spark plans and runs;
only sinks and version publishing trigger actions.
"""

__version__ = "0.1.0"
