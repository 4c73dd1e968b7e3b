"""Preparing text for language-model training: cleaning, de-duplication, scans and tokens."""
