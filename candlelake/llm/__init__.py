"""Text-corpus operators: quality rules, deduplication, decontamination, personal
data, language identification, tokenization and packing of training documents."""
