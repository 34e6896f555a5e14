"""Operators that turn web pages and raw documents into training text for language models.

* ``main_text``: main content extraction from HTML using line-block distribution.
* ``quality_rules``: quality classification from text statistics with a learned ``decision_list``.
* ``passage_quality``: quality scoring with gated attention over a document's passages.
* ``toxicity``: compression-based toxicity scoring with two zstandard dictionaries.
* ``secret_scan``: credential detection and redaction with one combined ``automaton``.
* ``bpe``: byte-pair encoding and decoding, with splits at forced token boundaries.
* ``decontamination``: benchmark overlap detection with a positional ``phrase_index``.
* ``url_filter``: host and path rules, and a blocklist with a Bloom filter pre-check.
* ``licences``: TF-IDF licence detection, with inheritance from parent directories.
* ``jaccard_join``: near-duplicate detection with word ``shingles`` and token-combination prefixes.

``jobs`` runs them on a dataset directory. The rest of the library doesn't depend on this package.
"""
