"""Text preparation for language-model training data.

Each module holds one operator over a table of documents (or conversations);
``queries`` applies them to a folder of tables and states their results as
one row per document.
"""
