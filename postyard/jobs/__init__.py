"""Batch jobs that move posts from one store to the next. Each can be rerun after a failure."""
