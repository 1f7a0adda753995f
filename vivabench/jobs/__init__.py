"""Entry points that run a job end to end and publish its results to an output folder."""
