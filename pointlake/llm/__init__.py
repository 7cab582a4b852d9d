"""Operators that clean, score and mix text for language-model training."""
