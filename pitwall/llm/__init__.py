"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator over documents (`doc_id`, `text`, ...) or web pages
(`page_id`, `url`, `html`); `jobs` holds the entry points over stored tables.

    sharding         contiguous shards of near-equal bytes
    language         language identification with a small byte-level network
    fingerprints     weighted SimHash and Hamming search over permuted block tables
    urls             host verdicts from rules and trust spread over the link graph
    tiling           benchmark decontamination by greedy string tiling
    neardup          near-duplicate components of SimHash fingerprints
    pieces           SentencePiece models on the tokenizers library
    substrings       removal of word passages that occur earlier in the corpus
    extraction       main text of HTML pages
    archive          content-addressed WARC archive
    jaccard          groups of texts that share most of their word shingles
    negatives        hard negatives for contrastive training from labelled vectors
    filters          what quality filters remove, alone and behind others
"""
