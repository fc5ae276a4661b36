"""Term counts, vocabularies, TF-IDF weights and keywords, all represented as DataFrames."""
