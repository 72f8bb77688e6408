"""Data quality checks for dropped rows, double counting and inconsistent inputs."""
