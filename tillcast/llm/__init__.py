"""Prepare text for language model training: filtering, deduplication, scanning and mixing.

Nothing else in tillcast imports this subpackage. Its operators read only the columns listed in
their docstrings, so other columns may have any name and type. Reused intermediate results are
materialized as Parquet in the session's shared folder, so they survive executor loss.
"""
