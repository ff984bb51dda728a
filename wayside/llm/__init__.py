"""Operators for preparing training text: de-duplication, scans, scoring, tokens and sharding.

Each module holds one operator with its own interface; ``wayside.llm.jobs``
runs them over a folder of tables. Nothing else in the library imports this
package. Its functions travel to the executors with each task, so executors
need pyarrow and numpy, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
