"""Batch jobs that publish tables to an output directory and can be rerun or resumed."""
