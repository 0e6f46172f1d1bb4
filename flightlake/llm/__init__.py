"""Text and vector preparation for language-model training data.

Each module holds one operator over a table of documents, web pages or
vectors. :mod:`flightlake.llm.corpus` binds them to the stored tables.
"""
