"""Operators that turn crawled pages and raw documents into training data for language models.

Documents have a ``doc_id`` and a ``text``; pages have a ``page_id``, a ``url`` and ``html``.
Operators read only those columns, so additional columns may have any name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
