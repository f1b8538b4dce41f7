"""Test data builders, brute-force reference implementations and result comparison helpers."""
