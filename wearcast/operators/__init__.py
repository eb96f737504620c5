"""DataFrame operators. They take and return DataFrames and are independent of storage locations.

Labelled input has a 0/1 ``label`` column, and missing numeric values are null (see
``sources.tables.normalize_readings``).
"""
