"""Operators that prepare documents and embeddings for language-model training."""
