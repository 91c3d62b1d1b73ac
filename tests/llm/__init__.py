"""Tests for the corpus operators. All texts and vectors defined here are synthetic."""
