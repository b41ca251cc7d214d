"""Text corpus preprocessing for language model training.

``warc``             WARC writing and reassembly of segmented records
``urls``             URL rules and path templates learned from labelled pages
``language``         language identification
``toxicity``         toxicity scoring that handles misspellings and downweights quotations
``quality``          quality filters with thresholds that bound the false rejection rate
``near_duplicates``  near-duplicate clustering with b-bit MinHash
``language_model``   a sharded trigram model for text likelihood scoring
``neighbours``       approximate nearest neighbour search over embeddings
``mixing``           downsampling and upsampling sources to match target weights
``packing``          packing documents into fixed-length sequences
``sequences``        subword tokenization and packed token sequences
``jobs``             jobs that run these operators on a directory of tables

Nothing outside this subpackage depends on it.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
