"""Brute-force reference implementations of the queries in pure Python. They share no code with the library.

Each takes a mapping of table names to lists of rows, with timestamps in microseconds, and returns or yields tuples.
"""
