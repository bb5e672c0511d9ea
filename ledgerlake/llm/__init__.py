"""Text preprocessing for language model training: filtering, deduplication, decontamination and tokenization."""
