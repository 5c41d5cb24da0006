"""Preparation of training text: documents and web pages as Spark jobs.

One module per operation (cleaning, de-duplication, language, decontamination,
secrets, tokens, packing, sharding, web archives), each taking and returning
DataFrames; :mod:`ratescope.llm.jobs` applies them to the tables of a data
folder.  Nothing outside this package imports it.
"""
