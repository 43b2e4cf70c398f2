"""Preparing text and embeddings for training language models.

One module per operation, each a function from DataFrame to DataFrame:

* ``simhash``   near-duplicate texts by 64-bit fingerprints
* ``quality``   quality rules against language reference histograms
* ``slots``     sharding through fixed virtual slots
* ``grades``    ordinal regression on graded ratings
* ``lattice``   near-duplicate vectors by E8 lattice hashing
* ``context``   language identification by byte context trees
* ``merges``    byte-level BPE encoding and decoding in Spark expressions
* ``packing``   first-fit-decreasing packing into fixed-length sequences
* ``huffman``   compressed token files with checkpoints
* ``trie``      unigram token counts of whole texts
* ``alignment`` tokens of two tokenizers aligned, with corpus-wide counts
* ``whitening`` embeddings in principal components of unit variance
* ``lines``     dropping lines that earlier documents hold

``queries`` applies them to a folder of tables.
"""
