"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this package. Each operator has its own module:

``jaccard``          near-duplicate clustering with an exact similarity join
``language``         document- and span-level language identification
``decontamination``  benchmark contamination detection
``neighbours``       nearest-neighbour search by inner product
``preferences``      preference pairs of prompts and masked completions
``boilerplate``      removal of lines repeated across a site's pages
``url_filter``       filtering by host rules and a URL list
``warc``             Zstandard-compressed web archives
``mixing``           upsampling and downsampling of sources to target weights
``token_files``      compressed token ID files
``quality``          text quality classification
``infilling``        fill-in-the-middle (FIM) transformation
``merkle``           a dataset manifest with Merkle inclusion proofs for rows
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need the third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
