"""Models trained on salary and performance data: salaries, projections, risk, comparables and archetypes."""
