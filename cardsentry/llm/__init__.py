"""Training-data operators: cleaning, deduplication, scanning and packing of text corpora.

Every operator takes and returns DataFrames. Text work runs on Arrow batches
inside tasks; what crosses the cluster are counts, fingerprints and ids.
"""
