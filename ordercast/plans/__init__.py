"""End-to-end jobs that read input paths, apply operators and models, and write the results."""
