"""Individual mart and report transformations, each run in isolation over the whole book.

Use them to trace a dashboard metric back to the filter, join or formula that produced it.
Most share code with the final datasets. The plan family and rate age steps instead compute
explicitly what those datasets check by code prefix and expiry date.
"""
