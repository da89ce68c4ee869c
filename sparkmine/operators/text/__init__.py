"""Tokenization, word statistics and text feature extraction."""
