"""reelframe: movie catalog, tag and rating analytics as Spark DataFrame jobs.

The package turns a movie catalog, user tags and user ratings into
exploration reports, data-quality reports, a per-movie feature table and
evaluated classifiers, all as lazy Spark plans that scale with the data.

Layout:

* ``sources``   -- table loading, CSV scans and exports, catalog feed parsing
* ``functions`` -- column expressions and the fixed vocabularies
* ``operators`` -- DataFrame-to-DataFrame building blocks
* ``ml``        -- splitting, assembling, training, scoring and subset search
* ``plans``     -- the jobs, each a function of a session and a data folder
* ``streaming`` -- Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
