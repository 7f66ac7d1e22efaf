"""Text corpus preparation for language-model training: extract, filter, deduplicate and pack.

Operators take DataFrames and read only the columns they specify, so other columns can have any
name. Most scan their input more than once, so pass a materialized table, not an expensive plan.
"""
