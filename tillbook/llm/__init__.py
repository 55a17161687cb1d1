"""Text corpus preparation for language model training: filtering, scanning, mixing and encoding.

Operators take a DataFrame of documents with a bigint ``doc_id`` column and a ``text`` column.
Reporting operators return ``doc_id`` and their own output columns, while operators that filter or
rewrite documents preserve the input columns. Additional input columns therefore never conflict
with either kind of operator, regardless of their names.
"""
