"""estately: property-listing price models on Spark.

Stored result pages and CSV feeds become raw listing rows, raw rows become a
typed clean table, and the clean table becomes an encoded feature set on which
regression candidates are fitted, compared and saved as one scoring pipeline.

Subpackages:

- ``functions``: Column expressions (field cleaners, URL helpers).
- ``sources``: table access, HTML card extraction, CSV feeds.
- ``operators``: DataFrame operators and ML estimators (imputation, capping,
  splitting, encoding, scaling, metrics, graph walks, current-state merges).
- ``plans``: the jobs and reports, each a function of ``(spark, tables_dir)``.
- ``streaming``: Structured Streaming versions of the ingestion jobs.
"""

import sys

from pyspark import cloudpickle

# Functions sent to executors (the HTML and CSV parsers) travel with their
# code, so workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["__version__"]

__version__ = "0.1.0"
