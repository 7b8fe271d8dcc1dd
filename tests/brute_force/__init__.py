"""Brute-force reference implementations that compute expected job output row by row in plain Python.

Each public function named after a job takes ``Tables`` and yields that job's expected rows.
"""
