"""Operators that turn crawled text into training data: quality and toxicity
scoring, near-duplicate removal, decontamination, pseudonyms for personal
data, secret scans, URL filtering, token counts and source mixing."""
