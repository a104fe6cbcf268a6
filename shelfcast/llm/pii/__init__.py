"""Detect and mask PII using strict rules and a semi-Markov conditional random field."""
