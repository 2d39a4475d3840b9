"""Text preprocessing for LLM training: filtering, deduplication, pseudonymization, archiving and tokenization.

Document operators read the ``doc_id`` and ``text`` columns. Unless documented otherwise, null text is
treated as empty, a null id is treated as a regular id, and empty input produces empty output.
Operators named ``with_...`` preserve all rows and columns, but overwrite any existing column with
the same name as an output column. Other operators ignore extra columns.
"""
