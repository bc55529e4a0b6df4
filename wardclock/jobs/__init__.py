"""Batch jobs that execute the plans, publish the results to a warehouse directory and report the outcome."""
