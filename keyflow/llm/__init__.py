"""Operators that prepare text corpora for training: filtering, de-duplication, scanning and mixing."""
