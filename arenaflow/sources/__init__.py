"""Readers for the match-log tables, the event topic and the landing area."""
