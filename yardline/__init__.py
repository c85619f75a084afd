"""yardline: American-football player analytics on Spark DataFrames.

Every public function takes and returns Spark DataFrames (or reads tables
from a folder given as an argument).  Sub-packages:

* ``sources``   - reading the game, player and projection tables, CSV input
* ``functions`` - column-level helpers (NULL-strict sums, date parsing, ...)
* ``operators`` - reusable distributed building blocks (ordered ranks,
  histograms, density estimates, beta-binomial fits, upsert tables)
* ``plans``     - the analyses: season totals and points, injury cohorts and
  models, weekly panels and smoothed rates, projections and draft boards,
  posterior-draw summaries, regressions and mixed models
* ``streaming`` - incremental maintenance of the current projection table
"""

__all__ = ["session"]
