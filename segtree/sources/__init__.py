"""Readers and writers: landed CSV lines, admissions extracts, the numeric
matrix, saved tree documents, and report sinks."""
