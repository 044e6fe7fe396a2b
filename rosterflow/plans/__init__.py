"""The subscriber database jobs: cleaning, reports, the gate and the load."""
