"""Preparing text corpora for training language models.

One module per job: repeated passages (``passages``), licence notices (``licenses``), URL
filters (``urls``), byte-pair encoding (``bpe``), near-duplicate vectors (``vectors``), language
identification (``language``), token counts (``tokens``), benchmark leaks (``benchmarks``),
near-duplicate documents (``documents``), leaked credentials (``secrets``), byte-pair encoding by
ranks (``byte_ranks``), fill-in-the-middle examples (``infilling``) and draws that resemble a target
corpus (``resampling``). Each takes and returns DataFrames; ``queries`` runs them over a folder of corpus tables.
"""
