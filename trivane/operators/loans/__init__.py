"""Cleaning, assessing and reporting on a loan portfolio."""
