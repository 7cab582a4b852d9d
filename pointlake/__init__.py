"""pointlake: land-cover analytics for airborne laser point clouds on Spark.

The package is organised by the kind of work:

* ``sources``   - reading tiles, manifests, listings, text and run logs; writing results.
* ``functions`` - column expressions (coordinates, grid cells, spectral indices, casts, tokens).
* ``operators`` - DataFrame -> DataFrame building blocks (features, quality audits, model, text, runs).
* ``plans``     - end-to-end jobs over a folder of tables, one function per job.
* ``streaming`` - Structured Streaming versions of the jobs that follow data as it lands.

Every operator is a plain function of DataFrames and column names; the caller owns the
SparkSession, and nothing here changes session settings.
"""

import logging

# Jobs report through this logger: on stderr, unless the application has set up logging itself.
_reports = logging.StreamHandler()
_reports.addFilter(lambda record: not logging.getLogger().handlers)
logging.getLogger(__name__).addHandler(_reports)
logging.getLogger(__name__).setLevel(logging.INFO)

__version__ = "0.1.0"
