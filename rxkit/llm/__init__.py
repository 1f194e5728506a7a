"""Operators that prepare text corpora for training language models.

Each module holds one operator as a plain function of DataFrames, and a
``*_job(spark, data_dir)`` form that applies it to a whole table of a data
folder.  A document table has the columns ``doc_id`` and ``text``; every other
column is carried along or ignored, whatever its name.
"""
