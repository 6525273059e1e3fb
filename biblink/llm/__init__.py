"""Preparation of text corpora for language-model training, as Spark jobs.

One module per operation: ``quality`` (host-level rules), ``near_duplicates``
(n-gram Jaccard join), ``repeats`` (repeated passages by suffix order),
``mixing`` (sources to target weights), ``packing`` (fixed-length training
sequences), ``token_store`` (word-aligned token files), ``token_counts``
(greedy word-piece lengths), ``resharding`` (fewest bytes moved), ``warc``
(web archives that survive damage), ``vector_search`` (exact top-k),
``conversation_repair`` (cheapest edits), ``prefix_trie`` (shared beginnings of
conversations) and ``byte_pairs`` (byte-level BPE ids).
``jobs`` applies each of them to stored tables.

No other part of the library imports this package.
"""
