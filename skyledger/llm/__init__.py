"""Text preprocessing for language model training: filtering, deduplication, mixing, packing and token files.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Unless documented otherwise:

* null text is treated as an empty string, and text is processed in full regardless of length;
* every row counts as a document, including duplicate rows and rows with a null ID;
* extra columns are ignored, regardless of their names;
* empty input produces an empty result with the usual output schema.

Nothing else in the library depends on this package.
"""
