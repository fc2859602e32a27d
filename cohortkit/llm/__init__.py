"""Preparation of training text: filtering, deduplication, language and quality
models, tokenization and packing over tables of documents and web pages."""
