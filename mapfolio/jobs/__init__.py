"""Rerunnable batch jobs that process their inputs and write the outputs to a target."""
