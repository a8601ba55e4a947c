"""Training-data preparation over large text corpora: extraction, filtering, de-duplication, mixing, tokens."""
