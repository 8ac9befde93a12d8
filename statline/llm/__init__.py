"""Operators that prepare text for training language models: filtering, de-duplication, mixing, sharding, scoring."""
