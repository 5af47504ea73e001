"""Operators that turn a raw text corpus into training data for language models.

Documents have an integer ``doc_id`` and a ``text``; web pages have an integer ``page_id``, a
``url`` and ``html``. Each operator documents how it handles nulls, ties and duplicate rows.
All operators process whole texts of any length and return an empty result for empty input. Extra
input columns are passed through or ignored; any that share an output column's name are overwritten.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors only need the third-party packages installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
