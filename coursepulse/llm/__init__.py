"""Corpus preparation: operators that turn raw course texts and web pages into training data."""
