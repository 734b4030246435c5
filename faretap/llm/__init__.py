"""Operators of a text-corpus pipeline: filtering, deduplication, mixing,
packing and archive conversion over tables of documents and web pages."""
