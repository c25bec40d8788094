"""Readmission and length-of-stay analyses. Unless noted, duplicate rows are counted and null keys form a group."""
