"""Structured Streaming versions of the study: continuous cleaning, counts, hourly windows and corrections.

Every job reads new files from a landing folder, keeps its progress and state in
a checkpoint folder, and writes through an exactly-once sink, so it can be
stopped at any point and restarted without loss or double counting.
"""
