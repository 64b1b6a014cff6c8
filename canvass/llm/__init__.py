"""Training corpus preparation: scanning, filtering, deduplication, mixing and packing.

Each document is a row with an ID and text. Unless an operator documents otherwise, null text is
treated as empty, IDs may be null or duplicated, other columns pass through, and output columns
overwrite input columns with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
