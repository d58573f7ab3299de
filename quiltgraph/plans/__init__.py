"""End-to-end jobs: read a data folder, run one report or pipeline."""
