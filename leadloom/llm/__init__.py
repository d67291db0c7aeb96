"""Operators that turn a crawl into training data for language models.

Documents are DataFrames with an integer `doc_id` and a `text` column. Columns added by an operator overwrite input
columns of the same name; all others pass through. Nothing else in the library imports this package.
"""
