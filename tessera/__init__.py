"""tessera: batch and streaming analytics jobs written on Spark DataFrames.

The library answers reporting questions over customer and purchase tables,
counts words in text exports, joins points with rectangles, scores grid
density, finds distance outliers, clusters points and vectors, ranks linked
nodes, queries and bulk-updates nested person documents and walks category
hierarchies.  Every job is a plain function from DataFrames to a DataFrame, so
Catalyst plans the whole job and the work runs on the executors.

Layout:

* ``sources``   -- table loading, validated text parsing, JSON records,
                   seeded generators and text sinks.
* ``functions`` -- column expressions shared by several jobs.
* ``operators`` -- the jobs themselves, DataFrames in and out.
* ``plans``     -- one function per named query, ``(spark, data_dir)`` in,
                   DataFrame out, with optional output writing.
* ``streaming`` -- Structured Streaming versions of the feed jobs.
"""

__version__ = "0.1.0"
