"""End-to-end jobs that read an archive, run the operators and write to an output folder."""
