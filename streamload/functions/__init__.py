"""Column-level helpers: text decoding, JSON typing, time and identifier normalisation."""
