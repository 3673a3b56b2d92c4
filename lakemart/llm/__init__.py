"""Training data preparation for language models: filtering, deduplication, decontamination and tokenisation.

Operators add columns to their input DataFrame. An existing column with the same name as an output column is
overwritten. All other columns pass through unchanged, regardless of their names.
"""
