"""Preparing text corpora for language-model training.

Near-duplicate removal, quality and toxicity classifiers, fingerprints,
personal-data spans, n-gram language-model scores, weakly supervised quality
rules, sub-word encoding, chat formatting and sequence packing.
"""

import sys

from pyspark import cloudpickle

# Functions for the executors travel with their code, so the executors need
# not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
