"""Readers and writers: CSV (inferred, text, declared schema, vectors as text), Parquet, staged replace."""
