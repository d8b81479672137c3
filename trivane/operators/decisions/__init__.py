"""Solvers for Markov decision processes defined by transition tables or floor grids."""
