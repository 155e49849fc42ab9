"""Corpus preparation for training language models: one module per operator.

Every operator takes and returns DataFrames.  Texts are read whole, nothing is sampled
away, and whatever is broadcast or fetched to the driver has a size bound stated where it
happens.
"""
