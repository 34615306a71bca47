"""Text corpus preprocessing for language model training.

``toxicity``         toxicity scoring with gradient-boosted trees
``main_text``        article extraction from web pages
``quality``          quality scoring with kernel ridge regression
``decontamination``  detection of documents that contain benchmark items
``fingerprints``     SimHash fingerprints and Hamming radius search
``chat``             chat record normalization and templating
``sharding``         size-balanced sharding
``packing``          packing of tokens into fixed-length sequences
``substrings``       substring deduplication
``jaccard``          exact similarity join on word shingles

Documents have an integer ``doc_id`` and a ``text`` column. Operators that add columns overwrite any
existing column of the same name and preserve all others. The rest of the library does not depend on
this package.
"""

from forecourt.workers import register_pickle_by_value

register_pickle_by_value(__name__)
