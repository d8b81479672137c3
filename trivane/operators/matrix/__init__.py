"""Reshaping, profiling, imputing and decomposing tall numeric tables."""
