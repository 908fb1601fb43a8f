"""Prepare text corpora for LLM training: filtering, deduplication, decontamination and mixing.

The rest of the library does not depend on this package.
"""

from shelfweld.session import register_pickle_by_value

register_pickle_by_value(__name__)
