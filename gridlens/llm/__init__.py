"""Preparing text corpora for language-model training.

Archives, deduplication, search, mixing, quality, URL rules, tool calls,
language identification and tokenisation. ``queries`` holds the ready-to-run
jobs; nothing outside this package depends on it.
"""
