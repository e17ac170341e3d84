"""Jobs that prepare text and vectors for training language models.

Nothing else in the library imports this sub-package.  Every operator takes
DataFrames and returns one; :mod:`drivelake.llm.jobs` applies them to the
tables of a data folder.
"""
