"""drivelake: Spark jobs for the metadata of autonomous-driving test runs.

The package turns the exported recording database (logs, scenes, samples,
sensor captures, annotations, object instances and the two seeds, category
and visibility) into a versioned lake of bronze, silver and gold tables and
answers test-planning questions from it.  Every transform is a function from
DataFrames to a DataFrame that runs on the caller's SparkSession; only the
readers and sinks touch storage.

Sub-packages:

* ``sources``   - table schemas, readers, versioned lake storage, archives
* ``functions`` - column expressions (class leaf, city/zone, local time, words)
* ``operators`` - reusable DataFrame operators (ranking, rollups, chains, gaps,
  merges, size-checked broadcasts)
* ``plans``     - the silver and gold builders, analysis questions, data quality
  checks and the refresh pipeline
* ``streaming`` - Structured Streaming versions of ingest and counting jobs
* ``jobs``      - ready-made jobs taking ``(spark, data_dir)``
"""

import sys

from pyspark import cloudpickle

# Functions sent to workers carry their code along, so that workers need Spark's
# own Python packages but not this one.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
