"""Operators that prepare text for training language models. Nothing else in the library depends on them.

Documents have an integer ``doc_id`` and a ``text`` column. This subpackage is pickled by value, so it does not need to
be installed on executors. Code that runs in Python tasks may therefore use only this subpackage and third-party
libraries.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
