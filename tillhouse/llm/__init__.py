"""Text preprocessing for LLM training: filtering, deduplication, tokenization and sharding.

Operators read only the columns they name, such as `doc_id` and `text`, so extra input columns
cannot cause name collisions. Empty input produces an empty result with the usual schema.

Executor-side code is pickled by value, like `tillhouse.kernels`. It may depend on this subpackage
and those kernels, but on no other part of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
