"""Splitting, feature assembly, classifiers, scoring, accuracy and subset search."""
