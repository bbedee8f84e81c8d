"""Prepare text corpora for training language models: filtering, deduplication, mixing, sharding.

The rest of the library does not depend on this package. Its operators share three conventions:

- Documents have `doc_id` and `text` columns. Null text is treated as empty, and text is always
  processed in full.
- An operator that returns input columns preserves all of them. A result column overwrites an input
  column with the same name; no other names are reserved.
- An empty input produces an empty result with the usual schema.
"""
