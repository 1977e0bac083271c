"""Text corpus preprocessing for language model training.

Documents are rows with ``doc_id`` and ``text`` columns. Each operator has its own module, and
``queries`` applies them to a directory of Parquet tables. The rest of the library does not depend on
this package.
"""
