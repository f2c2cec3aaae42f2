"""Operations that turn raw text tables into language-model training data.

Each module holds one operation with its own parameters; ``jobs`` applies
them to a folder of tables with production settings.  Nothing outside this
package imports it.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with the job, so nothing has to be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
