"""Operators that prepare documents for training language models: token counts, passages that
repeat, near duplicates, decontamination, quality filters, source mixing, token files, scoring
and sharding.  Every operator takes and returns Spark DataFrames."""
