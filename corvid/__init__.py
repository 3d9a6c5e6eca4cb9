"""corvid: Spark-native analytics for sketches, link graphs and football match data.

The package is a set of ``DataFrame -> DataFrame`` operators (``operators``),
scalar column helpers (``functions``), readers and writers (``sources``),
Structured Streaming jobs (``streaming``) and whole jobs that wire them
together over a folder of tables (``plans``).
"""

__version__ = "0.1.0"

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with their code, so workers need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
