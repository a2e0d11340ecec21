"""DataFrame transformations.

Time series operators take ``keys``, the columns that identify a series. With no keys, the input
is a single global series. A null key is treated like any other key value.
"""
