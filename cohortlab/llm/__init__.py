"""Operators that turn a raw text corpus into training data.

Each module holds one operator on DataFrames and the job that binds it to a
folder of corpus tables.  Jobs write their intermediate tables under the
session's shared checkpoint folder, so a lost executor costs only the tasks it
ran.
"""
