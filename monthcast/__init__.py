"""monthcast: monthly sales analytics and forecasting as Spark DataFrame jobs.

The package turns loosely typed sales exports into a category-month panel,
builds lag and trailing-mean features, holds out the latest months, trains and
evaluates a gradient-boosted tree forecaster with MLlib, scores new requests
with a saved model, and produces seasonal and distribution summaries.

Subpackages:

* ``functions``  -- column expressions that read dirty text (numbers, dates).
* ``sources``    -- declared schemas, table readers, column-role resolution, CSV I/O.
* ``operators``  -- DataFrame-in, DataFrame-out building blocks.
* ``model``      -- the MLlib forecaster, its saved form and batch scoring.
* ``plans``      -- end-to-end jobs that read tables from a folder.
* ``streaming``  -- the incrementally maintained monthly panel.
"""

__version__ = "0.1.0"
