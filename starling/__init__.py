"""starling: rating-log analytics and an additive-effects rating model on Spark.

The package reads user-item rating logs and item catalogues (typed tables or
raw ``::``-delimited text), profiles them, derives time and title features,
draws reproducible stratified hold-outs in which every held-out user and item
is also seen in training, and fits, tunes and scores a shrunken additive
effects model ``rating ~ mu + b_item + b_user + b_genres + b_year + b_age``.

Everything is expressed as DataFrame operations so Catalyst plans the work and
the same code runs on a laptop or a large cluster.

Sub-packages:

* ``functions`` -- column expressions (parsing, time, titles, hashing, bins).
* ``sources``   -- table readers, raw-text parsers with quarantine, writers.
* ``operators`` -- DataFrame -> DataFrame building blocks (features, splits,
  model, profiles, histograms, approximate summaries).
* ``plans``     -- the named analyses over a folder of input tables.
* ``streaming`` -- Structured Streaming versions of ingest, scoring and
  running aggregates.
"""

__version__ = "0.1.0"
