"""Preparing text for language-model training: filters, near-duplicates, mixing, packing, search.

Every module holds one operator on DataFrames of documents (``doc_id``,
``text``, ``lang``, ``source``) and, at its end, the job that applies it to the
``documents`` (or ``pages``) table of a folder.  Nothing outside this
subpackage imports it.

Common rules: a null text counts as an empty one; columns an operator does not
need are ignored, whatever their names; intermediate tables that several steps
read are written to the cluster's shared checkpoint folder, so a lost executor
costs only the tasks it ran.
"""
