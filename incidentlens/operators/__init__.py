"""DataFrame operators: each takes DataFrames and returns a DataFrame.

They declare the work with the DataFrame API and leave the physical plan to
Catalyst; where the semantics need Python (per-location model fitting), the
work runs in grouped pandas functions on the executors.
"""
