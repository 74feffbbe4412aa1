"""Plans: dataset specs of the worked example, the generic load, runs and reports."""
