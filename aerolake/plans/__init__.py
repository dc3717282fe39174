"""Batch jobs that build and maintain the data lake and its relational copy.

Every job validates its input before writing and is safe to rerun after being interrupted at any
point.
"""
