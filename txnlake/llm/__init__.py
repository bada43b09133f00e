"""Training-data operators over document tables: quality, deduplication, mixing, packing.

Nothing else in the package imports this subpackage.
"""
