"""Customer jobs: memberships, cohorts, identity resolution, distinct counts and locations."""
