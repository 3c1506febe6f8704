"""storelens: multi-tenant e-commerce and marketing reports on Spark.

Every report is a function from DataFrames to a lazy DataFrame built only
from Spark's own operators, so Catalyst can prune columns, push filters to
the Parquet scan and split partial from final aggregation.  Jobs named
``*_job`` take ``(spark, base_dir, **params)``, read the input tables from
``base_dir`` and return the report.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# The few pandas UDFs in the library carry their code with the task, so
# executors need no separate copy of this package on their path.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
