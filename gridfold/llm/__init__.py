"""Text preprocessing for language-model training: filtering, deduplication, scoring, tokenising and packing.

Unless documented otherwise, each operator takes a DataFrame and returns one output row per input row. All follow
these conventions:

- Null text is treated as empty, and text is never truncated.
- Ids may be null or non-unique. Each row is a separate document, so a repeated row counts as a duplicate. Where order
  matters, rows are sorted by id ascending with nulls last, then by text.
- Other columns pass through, but an output column overwrites an input column of the same name.
- Empty input gives an empty result with the usual schema.
"""

from gridfold.runtime import register_pickle_by_value

register_pickle_by_value(__name__)
