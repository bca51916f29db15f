"""Language identification with one unigram model per language over a fixed vocabulary."""
