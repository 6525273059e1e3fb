"""biblink: bibliography analytics and link-graph ranking on Spark DataFrames.

The package turns raw bibliography dumps and adjacency-list link files into
tables and answers questions about authors, venues, co-authorship and page
importance.  Every job is a function from DataFrames to a DataFrame, so
Catalyst plans the whole computation and the work spreads over the cluster.

Layout:

* ``functions`` - column expressions (area labels, decades, author cleaning,
  XML entity decoding, link-line parsing).
* ``sources``   - readers for stored tables, dump records and text files.
* ``sinks``     - guarded writers: new locations only, keyed inserts, report lines.
* ``operators`` - reusable relational building blocks (authorships, pairs,
  top-k, iterative graph algorithms, similarity search).
* ``plans``     - the end-to-end jobs, each also exposed as ``<job>(spark, tables_dir)``.
* ``streaming`` - Structured Streaming jobs over the dump feed.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# The few Python functions that run inside tasks (the Unicode normaliser and
# the reader of dump files) are shipped with the task itself, so
# executors need no copy of this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
