"""The monthly refresh, which orchestrates the other jobs and can resume after an interruption."""
