"""Tests for the corpus operators. All texts, URLs and dialogues in them are synthetic."""
