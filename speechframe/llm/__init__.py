"""Building training text for language models from a table of documents.

Each module holds one operator; ``jobs`` holds one ready job per operator over a
folder of tables.  Documents have ``doc_id``, ``text`` and any other columns.
"""
