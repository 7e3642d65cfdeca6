"""Structured Streaming jobs that keep the marks table and its reports current."""
