"""End-to-end jobs that read input, compose operators and models, and save the results."""
