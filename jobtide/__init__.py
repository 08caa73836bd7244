"""jobtide: a Spark-native pipeline and analytics library for job postings.

The library turns stored pages of a job board into a typed, date-partitioned
history of offers and answers labour-market questions over it:

* ``jobtide.operators``  - page extraction jobs, deduplication, offer selection
* ``jobtide.functions``  - column expressions that normalise free text
* ``jobtide.sources``    - stage files and the partitioned history table
* ``jobtide.plans``      - curation, daily runs, backfills and reports
* ``jobtide.streaming``  - Structured Streaming variants of the daily jobs

Every function builds a DataFrame plan; nothing is collected to the driver.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

__version__ = "0.1.0"

# Functions of this package that run inside tasks (page parsing, grouped pandas
# steps) travel with their closures, so executors need no installed copy.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
