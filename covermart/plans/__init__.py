"""Lazy query plans for the core datasets: valued policies, customer mart and submission report."""
