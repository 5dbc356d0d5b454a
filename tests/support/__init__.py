"""Shared test helpers: small inputs and slow but simple reference implementations of the jobs."""
