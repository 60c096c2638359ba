"""Table transforms: conform, merge, marts, KPI queries and workforce changes.

Every operator is a function of DataFrames (plus as_of and options) that
returns a lazy DataFrame; none of them reads storage or the wall clock
except for the optional ``processed_at`` stamp.
"""
