"""Brute-force reference implementations of the queries in plain Python. They share no code with the library."""
